SELECT ['account', 'region', 'all'][1 + grouping(l.region) + grouping(l.account_code)] AS total_level,
       coalesce(l.region, 'ALL') AS region, coalesce(l.account_code, 'ALL') AS account_code,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(allocated), 0)::BIGINT AS units, coalesce(sum(gross), 0) AS gross,
       coalesce(sum(discount), 0) AS discount, coalesce(sum(net_amt), 0) AS net_amt
FROM ${bill_lines} l
GROUP BY ROLLUP (l.region, l.account_code)
