WITH keyed AS (
    SELECT *, coalesce(order_id, 'nan') || coalesce(sku, 'nan') || coalesce(qty::VARCHAR, 'nan') || coalesce(fc, 'nan')
              AS match_key
    FROM (SELECT * FROM ${drop_already_billed} UNION ALL BY NAME SELECT * FROM billed)
)
SELECT s.*, count(*) AS billed_rows
FROM keyed s JOIN keyed b ON b.match_key = s.match_key AND b.seq IS NULL AND s.seq IS NOT NULL
GROUP BY ALL
