WITH lines AS MATERIALIZED ${allocate_stock},
     shared AS (
         SELECT * FROM (SELECT DISTINCT region, scancode, stock_sku FROM stock WHERE scancode IS NOT NULL)
         QUALIFY count(*) OVER (PARTITION BY region, scancode) > 1
     ),
     paired AS (
         SELECT s.*, l.allocated, l.scancode = s.scancode AS same_code,
                l.stock_sku IS NOT DISTINCT FROM s.stock_sku AS same_pool
         FROM shared s LEFT JOIN lines l USING (region)
     )
SELECT region, scancode, stock_sku,
       sum(if(allocated > 0 AND same_code AND same_pool, allocated, 0))::BIGINT AS taken,
       sum(if(allocated > 0 AND same_code AND NOT same_pool, allocated, 0))::BIGINT AS taken_by_others,
       sum(if(allocated < 0 AND same_pool, -allocated, 0))::BIGINT AS pool_short
FROM paired GROUP BY ALL
