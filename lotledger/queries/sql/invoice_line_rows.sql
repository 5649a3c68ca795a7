SELECT region, dense_rank() OVER (PARTITION BY region ORDER BY order_id, account_code) AS invoice_no,
       row_number() OVER (PARTITION BY region, order_id, account_code ORDER BY sku, lot_seq) AS line_no,
       count(*) OVER (PARTITION BY region, order_id, account_code) AS line_count,
       order_id, account_code, sku, lot_seq, scancode, mrp, allocated, gross, discount, net_amt
FROM ${bill_lines}
