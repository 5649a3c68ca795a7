WITH progress AS (
    SELECT region, stock_sku, turn AS seq,
           (sum(qty) OVER (PARTITION BY region, stock_sku ORDER BY turn))::BIGINT AS demanded,
           coalesce(on_hand, 0) AS on_hand
    FROM ${parcel_demand} LEFT JOIN ${stock_valuation} USING (region, stock_sku)
    WHERE stock_sku IS NOT NULL
)
SELECT region, stock_sku, alert, seq, demanded, on_hand
FROM (
    SELECT *, 'low' AS alert FROM progress WHERE demanded::HUGEINT * 5 >= on_hand::HUGEINT * 4
    UNION ALL
    SELECT *, 'out' FROM progress WHERE demanded > on_hand
)
QUALIFY row_number() OVER (PARTITION BY region, stock_sku, alert ORDER BY seq) = 1
