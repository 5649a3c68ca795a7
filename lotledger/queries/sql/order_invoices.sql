SELECT region, row_number() OVER (PARTITION BY region ORDER BY order_id, account_code) AS invoice_no,
       order_id, account_code,
       list({sku: sku, scancode: scancode, allocated: allocated} ORDER BY sku, lot_seq) AS invoice_lines,
       sum(allocated)::BIGINT AS units, sum(gross) AS gross, sum(discount) AS discount, sum(net_amt) AS net_amt
FROM ${bill_lines}
GROUP BY region, order_id, account_code
