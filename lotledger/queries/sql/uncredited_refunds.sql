WITH billable AS MATERIALIZED (SELECT * FROM ${run_lines} WHERE billable),
     items AS (SELECT DISTINCT order_id, sku, moq, true AS invoiced FROM billable),
     credited AS (SELECT refund_seq AS seq, sum(units)::BIGINT AS taken FROM ${refund_takes} GROUP BY ALL)
SELECT seq AS refund_seq, order_id, sku, qty, coalesce(taken, 0) AS credited_units,
       CASE WHEN order_id IS NULL OR sku IS NULL THEN 'no_key'
            WHEN coalesce(qty, 0) <= 0 THEN 'no_quantity'
            WHEN invoiced AND coalesce(moq, 0) <= 0 THEN 'no_pack_size'
            WHEN invoiced THEN 'exceeds_invoice'
            WHEN EXISTS (FROM billed b WHERE b.order_id = t.order_id AND b.sku = t.sku) THEN 'billed_earlier'
            WHEN EXISTS (FROM shipments s WHERE s.order_id = t.order_id AND s.sku = t.sku) THEN 'not_invoiced'
            ELSE 'not_shipped' END AS cause
FROM tax_items t LEFT JOIN items USING (order_id, sku) LEFT JOIN credited USING (seq)
WHERE txn_type = 'Refund' AND (taken IS NULL OR taken < qty * moq)
