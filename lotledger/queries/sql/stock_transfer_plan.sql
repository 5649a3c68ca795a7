WITH needs AS MATERIALIZED (SELECT * FROM ${pool_fill_rates} WHERE short_units > 0),
     closed AS MATERIALIZED (
         SELECT * FROM ${closing_stock_merge}
         QUALIFY scancode IS NULL OR seq = min(seq) OVER (PARTITION BY region, scancode)
     ),
     spares AS (
         SELECT region, stock_sku, sum(closing) AS spare
         FROM closed ANTI JOIN needs USING (region, stock_sku) WHERE closing > 0 GROUP BY ALL
     ),
     wanted AS (
         SELECT *, sum(short_units) OVER (PARTITION BY stock_sku ORDER BY short_units DESC, region) AS up_to FROM needs
     ),
     offered AS (SELECT *, sum(spare) OVER (PARTITION BY stock_sku ORDER BY spare DESC, region) AS up_to FROM spares)
SELECT stock_sku, o.region AS from_region, w.region AS to_region,
       (least(w.up_to, o.up_to) - greatest(w.up_to - short_units, o.up_to - spare))::BIGINT AS units
FROM wanted w JOIN offered o USING (stock_sku)
WHERE units > 0
