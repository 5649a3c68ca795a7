SELECT s.*,
       first(moq ORDER BY p.seq) FILTER (moq IS NOT NULL) AS moq,
       first(stock_sku ORDER BY p.seq) FILTER (stock_sku IS NOT NULL) AS stock_sku,
       count(p.seq) AS product_rows, try_cast(sum(qty::HUGEINT * moq) AS BIGINT) AS units,
       units IS NULL AND count(qty::HUGEINT * moq) > 0 AS overflow
FROM ${drop_already_billed} s LEFT JOIN products p USING (sku)
GROUP BY s.seq, s.order_id, s.sku, s.qty, s.fc
