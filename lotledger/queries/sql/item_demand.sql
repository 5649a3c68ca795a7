-- Demand from the enclosing statement's parcels, listings and prices, separately per batch of parcels.
SELECT s.batch, s.order_id, s.sku,
       coalesce(sum(s.qty * p.moq), 0)::BIGINT AS qty,
       first(s.fc ORDER BY s.seq) FILTER (s.fc IS NOT NULL) AS fc,
       first(p.moq ORDER BY p.seq) FILTER (p.moq IS NOT NULL) AS moq,
       first(p.stock_sku ORDER BY p.seq) FILTER (p.stock_sku IS NOT NULL) AS stock_sku,
       first(l.net_amt ORDER BY l.seq) AS net_amt,
       min(s.seq) AS first_seq
FROM parcels s
LEFT JOIN listings p ON p.sku = s.sku
LEFT JOIN prices l ON l.order_id = s.order_id AND l.sku = s.sku
WHERE s.order_id IS NOT NULL AND s.sku IS NOT NULL
GROUP BY s.batch, s.order_id, s.sku
