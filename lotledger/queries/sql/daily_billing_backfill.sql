WITH parcels AS (
         SELECT *, reported_at::DATE AS batch
         FROM shipments WHERE seq IN (SELECT seq FROM ${drop_already_billed})
         QUALIFY batch = min(batch) OVER (PARTITION BY order_id, sku, qty, fc)
     ),
     listings AS (SELECT * FROM products),
     prices AS ${order_net_amounts},
     demand AS (SELECT *, ${fc_region} AS region FROM ${item_demand})
SELECT batch AS run_day, order_id, sku, region, qty, lot_seq, shortage, allocated, net_amt, discount, billable
FROM ${served_lines}
