-- The units that each refund takes from each of the enclosing statement's billable lines, matched unit by unit.
WITH billed_units AS (
         SELECT order_id, sku, lot_seq, row_number() OVER (PARTITION BY order_id, sku ORDER BY lot_seq) AS unit
         FROM (SELECT order_id, sku, lot_seq, unnest(range(allocated)) FROM billable)
     ),
     claimed_units AS (
         SELECT order_id, sku, seq, invoiced_on, row_number() OVER (PARTITION BY order_id, sku ORDER BY seq) AS unit
         FROM (
             SELECT order_id, sku, seq, invoiced_on, unnest(range(qty * moq))
             FROM tax_items JOIN (SELECT DISTINCT order_id, sku, moq FROM billable) USING (order_id, sku)
             WHERE txn_type = 'Refund' AND qty > 0 AND moq > 0
         )
     )
SELECT seq AS refund_seq, invoiced_on AS refunded_on, order_id, sku, lot_seq, count(*) AS units
FROM claimed_units JOIN billed_units USING (order_id, sku, unit)
GROUP BY ALL
