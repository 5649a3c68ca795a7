WITH sent AS (
    SELECT order_id, sku, coalesce(sum(qty), 0)::BIGINT AS shipped
    FROM ${first_shipments} WHERE order_id IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
)
SELECT order_id, sku, status, qty AS ordered, shipped,
       CASE WHEN seq IS NULL THEN 'no_order_line'
            WHEN shipped IS NULL AND status IN ('Shipping', 'Shipped') THEN 'not_shipped'
            WHEN shipped IS NULL THEN 'not_due'
            WHEN status IS NULL OR status NOT IN ('Shipping', 'Shipped') THEN 'status_conflict'
            WHEN qty IS DISTINCT FROM shipped THEN 'qty_differs'
            ELSE 'ok' END AS finding
FROM ${stream_order_status_upsert} FULL JOIN sent USING (order_id, sku)
