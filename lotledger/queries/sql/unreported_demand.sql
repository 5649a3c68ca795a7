SELECT order_id, sku, qty, fc, net_amt,
       CASE WHEN product_rows = 0 THEN 'unknown_product' WHEN moq IS NULL THEN 'no_pack_size'
            WHEN qty <= 0 THEN 'no_quantity' ELSE 'unrouted' END AS cause
FROM ${match_counts}
WHERE qty <= 0 OR region IS NULL
