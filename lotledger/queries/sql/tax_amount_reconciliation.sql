WITH ordered AS (
         SELECT order_id, sum(net_amt) AS order_amt
         FROM (FROM ${order_net_amounts} QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY seq) = 1)
         GROUP BY ALL
     ),
     invoiced AS (
         SELECT order_id, sum(if(isfinite(invoice_amt), invoice_amt, 0)) AS tax_amt
         FROM (SELECT *, 1 AS report FROM tax_b2c UNION ALL BY NAME SELECT *, 2 AS report FROM tax_b2b)
         WHERE txn_type = 'Shipment'
         GROUP BY order_id, report
         QUALIFY report = min(report) OVER (PARTITION BY order_id)
     )
SELECT order_id, order_amt, tax_amt,
       CASE WHEN tax_amt IS NULL THEN 'no_tax_rows' WHEN order_amt IS NULL THEN 'no_order_lines'
            WHEN abs(order_amt - tax_amt) > 0.005 THEN 'differs' ELSE 'ok' END AS finding
FROM ordered FULL JOIN invoiced USING (order_id)
WHERE order_id IS NOT NULL
