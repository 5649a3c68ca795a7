SELECT order_id, sku, try_cast(sum(qty) AS BIGINT) AS packs, packs IS NULL AND count(qty) > 0 AS overflow,
       first(fc ORDER BY seq) FILTER (fc IS NOT NULL) AS fc, first(fc ORDER BY seq) AS booking_fc
FROM ${drop_already_billed}
WHERE order_id IS NOT NULL AND sku IS NOT NULL
GROUP BY order_id, sku
