WITH items AS (
    SELECT order_id, sku, count(*) AS lines, count(*) FILTER (billable) AS good FROM ${run_lines} GROUP BY ALL
)
SELECT s.fc,
       CASE WHEN s.fc = 'XHJW' THEN 'excluded'
            WHEN u.seq IS NULL THEN 'already_billed'
            WHEN s.order_id IS NULL OR s.sku IS NULL THEN 'no_key'
            WHEN lines IS NULL THEN 'unreported'
            WHEN good = lines THEN 'billable'
            WHEN good = 0 THEN 'rejected'
            ELSE 'partly_billable' END AS fate,
       count(*) AS line_count, coalesce(sum(s.qty), 0)::BIGINT AS packs
FROM shipments s
LEFT JOIN items USING (order_id, sku)
LEFT JOIN ${drop_already_billed} u ON u.seq = s.seq
GROUP BY ALL
