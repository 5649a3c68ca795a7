WITH billable AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY order_id, account_code) AS invoice_no FROM ${bill_lines}
)
SELECT region, dense_rank() OVER (PARTITION BY region ORDER BY refund_seq) AS note_no, refund_seq, refunded_on,
       invoice_no, order_id, account_code, sku, lot_seq, scancode, units, gross * units / allocated AS gross,
       discount * units / allocated AS discount, net_amt * units / allocated AS net_amt
FROM ${refund_takes} JOIN billable USING (order_id, sku, lot_seq)
