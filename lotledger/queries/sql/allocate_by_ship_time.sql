WITH times AS (
         SELECT order_id, sku, min(shipped_at) AS shipped_at
         FROM shipments WHERE seq IN (SELECT seq FROM ${drop_already_billed}) GROUP BY ALL
     ),
     queue AS MATERIALIZED (
         SELECT *, row_number() OVER (ORDER BY shipped_at NULLS LAST, order_id, sku) AS turn
         FROM ${routed_demand} JOIN times USING (order_id, sku)
         WHERE qty > 0 AND region IS NOT NULL
     ),
     shelf AS (SELECT *, row_number() OVER (ORDER BY nullif(mrp, 'NaN'::DOUBLE) NULLS LAST, seq) AS place FROM stock)
SELECT order_id, sku, region, stock_sku, qty, lot_seq, shortage, scancode, mrp, allocated FROM ${greedy_allocation}
