SELECT order_id, sku, seq, status, qty, net_amt, count(*) OVER (PARTITION BY order_id, sku) AS versions
FROM ${line_amounts}
WHERE order_id IS NOT NULL AND sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
