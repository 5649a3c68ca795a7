WITH items AS (SELECT stock_sku, sum(units)::BIGINT AS units FROM ${daily_pool_units} GROUP BY ALL),
     ranked AS (
         SELECT *, row_number() OVER by_units AS rank_no, sum(units) OVER by_units AS so_far,
                sum(units) OVER () AS overall
         FROM items WINDOW by_units AS (ORDER BY units DESC, stock_sku)
     )
SELECT stock_sku, units, rank_no, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - units) * 5 < overall * 4 THEN 'A'
            WHEN (so_far - units) * 20 < overall * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
