SELECT order_id, sku, product_rows, price_rows, qty,
       coalesce(packs * moq, 0)::BIGINT AS single_qty, qty - single_qty AS excess_qty
FROM ${match_counts}
JOIN (SELECT order_id, sku, sum(qty) AS packs FROM ${drop_already_billed} GROUP BY ALL) USING (order_id, sku)
WHERE product_rows > 1 OR price_rows > 1
