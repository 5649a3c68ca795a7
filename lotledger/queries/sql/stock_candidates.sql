SELECT order_id, sku, d.region, d.stock_sku, qty, count(seq) AS lot_count,
       min(seq) AS first_lot_seq, max(seq) AS last_lot_seq,
       min(mrp) FILTER (isfinite(mrp)) AS lowest_mrp, max(mrp) FILTER (isfinite(mrp)) AS highest_mrp
FROM ${routed_demand} d
LEFT JOIN stock s ON s.region = d.region AND s.stock_sku IS NOT DISTINCT FROM d.stock_sku
WHERE qty > 0 AND d.region IS NOT NULL
GROUP BY ALL
