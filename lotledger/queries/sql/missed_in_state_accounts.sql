-- DuckDB's edit distance counts bytes. Region names are ASCII, so any other character can become '?'.
SELECT region, ship_state,
       levenshtein(regexp_replace(upper(trim(ship_state, ' ')), '[^\x00-\x7f]', '?', 'g'), region)::INTEGER AS distance,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM ${classify_accounts}
WHERE account_code = '1234567891' AND distance <= 2
GROUP BY ALL
