-- The demand with its numbers of product rows and priced order lines.
WITH priced AS ${order_net_amounts}
SELECT *,
       (SELECT count(*) FROM products p WHERE p.sku = d.sku) AS product_rows,
       (SELECT count(*) FROM priced l WHERE l.order_id = d.order_id AND l.sku = d.sku) AS price_rows
FROM ${routed_demand} d
