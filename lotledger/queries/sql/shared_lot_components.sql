WITH RECURSIVE
members AS (SELECT *, min(seq) OVER (PARTITION BY region, stock_sku) AS pool_id FROM stock),
links AS (SELECT DISTINCT a.pool_id AS a, b.pool_id AS b FROM members a JOIN members b USING (region, scancode)),
reachable AS (
    SELECT region, stock_sku, pool_id FROM members
    UNION
    SELECT region, stock_sku, b FROM reachable JOIN links ON a = pool_id
)
SELECT region, stock_sku, min(pool_id) AS component_id, count(*) AS pool_count FROM reachable GROUP BY ALL
