WITH priced AS (SELECT n.*, updated_at FROM ${order_net_amounts} n JOIN order_lines USING (seq))
SELECT s.seq AS shipment_seq, l.seq AS line_seq, s.order_id, s.sku, l.net_amt
FROM shipments s
LEFT JOIN priced l ON l.order_id = s.order_id AND l.sku = s.sku
    AND l.updated_at BETWEEN s.shipped_at - INTERVAL 72 HOURS AND s.shipped_at + INTERVAL 72 HOURS
