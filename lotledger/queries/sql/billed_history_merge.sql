SELECT order_id, sku, qty, fc, false AS added FROM billed
UNION
SELECT order_id, sku, qty, fc, true
FROM ${drop_already_billed} SEMI JOIN (SELECT * FROM ${run_lines} WHERE billable) USING (order_id, sku)
