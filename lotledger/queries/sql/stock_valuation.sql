WITH lots AS (
    SELECT *, stock > 0 AND (scancode IS NULL OR seq = min(seq) OVER (PARTITION BY region, scancode)) AS live FROM stock
)
SELECT region, stock_sku, count(*) FILTER (live) AS live_lots, sum(if(live, stock, 0))::BIGINT AS on_hand,
       sum(if(live AND isfinite(mrp), mrp * stock, 0)) AS list_value,
       sum(if(live AND NOT coalesce(isfinite(mrp), false), stock, 0))::BIGINT AS unpriced_units
FROM lots WHERE stock_sku IS NOT NULL GROUP BY ALL
