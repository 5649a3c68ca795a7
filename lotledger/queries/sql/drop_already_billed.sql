SELECT seq, order_id, sku, qty, fc
FROM shipments s
WHERE fc IS DISTINCT FROM 'XHJW'
  AND NOT EXISTS (
      SELECT 1 FROM billed b
      WHERE b.order_id IS NOT DISTINCT FROM s.order_id AND b.sku IS NOT DISTINCT FROM s.sku
        AND b.qty IS NOT DISTINCT FROM s.qty AND b.fc IS NOT DISTINCT FROM s.fc
  )
