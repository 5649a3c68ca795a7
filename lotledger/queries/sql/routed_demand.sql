-- The demand of a run with its region, before states and accounts are added.
WITH parcels AS (SELECT *, 0 AS batch FROM ${drop_already_billed}),
     listings AS (SELECT * FROM products),
     prices AS ${order_net_amounts}
SELECT *, ${fc_region} AS region FROM ${item_demand}
