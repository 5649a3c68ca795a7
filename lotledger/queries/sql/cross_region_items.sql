SELECT order_id, sku, region, count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS packs,
       row_number() OVER (PARTITION BY order_id, sku ORDER BY min(seq)) = 1 AS drawn_here
FROM (SELECT *, coalesce(${fc_region}, 'NONE') AS region FROM ${drop_already_billed})
WHERE order_id IS NOT NULL AND sku IS NOT NULL AND fc IS NOT NULL
GROUP BY order_id, sku, region
QUALIFY count(*) OVER (PARTITION BY order_id, sku) > 1
