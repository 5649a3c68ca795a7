WITH checks AS (
    SELECT s.seq, s.region, s.stock_sku, s.scancode,
           s.stock_sku IS NULL AS no_stock_sku,
           s.scancode IS NULL AS no_scancode,
           s.stock IS NULL AS no_stock,
           s.stock < 0 AS negative_stock,
           NOT coalesce(isfinite(s.mrp) AND s.mrp > 0, false) AS bad_mrp,
           bool_or(t.seq IS NOT NULL AND t.stock_sku IS NOT DISTINCT FROM s.stock_sku) AS repeated_lot,
           bool_or(t.seq IS NOT NULL AND t.stock_sku IS DISTINCT FROM s.stock_sku) AS shared_lot,
           bool_or(t.seq IS NOT NULL AND t.stock IS DISTINCT FROM s.stock) AS conflicting_stock
    FROM stock s LEFT JOIN stock t ON t.region = s.region AND t.scancode = s.scancode AND t.seq <> s.seq
    GROUP BY ALL
)
SELECT seq, issue, region, stock_sku, scancode
FROM checks
UNPIVOT (applies FOR issue IN (
    no_stock_sku, no_scancode, no_stock, negative_stock, bad_mrp, repeated_lot, shared_lot, conflicting_stock
))
WHERE applies
