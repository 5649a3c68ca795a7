-- Shipments without those that were sent again.
SELECT * FROM shipments QUALIFY shipment_id IS NULL OR row_number() OVER (PARTITION BY shipment_id ORDER BY seq) = 1
