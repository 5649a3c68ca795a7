WITH checks AS (
    SELECT seq, sku,
           sku IS NULL AS no_sku,
           sku <> trim(sku, ' ') AS padded_sku,
           coalesce(moq, 0) <= 0 AS bad_moq,
           stock_sku IS NULL AS no_stock_sku,
           stock_sku IS NOT NULL AND NOT EXISTS (FROM stock s WHERE s.stock_sku = p.stock_sku) AS not_stocked,
           EXISTS (
               FROM products o
               WHERE o.sku = p.sku AND (o.moq IS DISTINCT FROM p.moq OR o.stock_sku IS DISTINCT FROM p.stock_sku)
           ) AS conflicting_sku,
           EXISTS (FROM products o WHERE o.sku = p.sku AND o.seq <> p.seq) AS has_twin
    FROM products p
)
SELECT seq, issue, sku
FROM (SELECT *, has_twin AND NOT conflicting_sku AS repeated_sku FROM checks)
UNPIVOT (applies FOR issue IN (no_sku, padded_sku, bad_moq, no_stock_sku, not_stocked, conflicting_sku, repeated_sku))
WHERE applies
