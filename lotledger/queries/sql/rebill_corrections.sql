WITH given AS (
         SELECT order_id, sku, sum(allocated) AS units, sum(net_amt) AS amount
         FROM ${run_lines} WHERE billable GROUP BY ALL
     ),
     parcels AS (SELECT *, 0 AS batch FROM ${drop_already_billed} WHERE seq IN (SELECT seq FROM ${first_shipments})),
     listings AS ${first_products},
     prices AS (FROM ${order_net_amounts} QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY seq) = 1),
     demand AS (SELECT *, ${fc_region} AS region FROM ${item_demand}),
     cleaned AS (
         SELECT order_id, sku, sum(allocated) AS units, sum(net_amt) AS amount
         FROM ${served_lines} WHERE billable GROUP BY ALL
     )
SELECT order_id, sku,
       coalesce(g.units, 0)::BIGINT AS units_before, coalesce(c.units, 0)::BIGINT AS units_after,
       coalesce(g.amount, 0) AS amount_before, coalesce(c.amount, 0) AS amount_after
FROM given g FULL JOIN cleaned c USING (order_id, sku)
WHERE g.units IS DISTINCT FROM c.units
