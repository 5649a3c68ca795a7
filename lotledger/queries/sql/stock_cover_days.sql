WITH sales AS (
         SELECT region, stock_sku, sum(units) FILTER (ship_day >= DATE '2025-06-03') AS sold, max(ship_day) AS last_day
         FROM ${daily_pool_units} WHERE ship_day <= DATE '2025-06-30' GROUP BY ALL
     ),
     pools AS (
         SELECT region, stock_sku, last_day,
                coalesce(v.on_hand, 0) AS on_hand, coalesce(sold, 0)::BIGINT AS recent_units
         FROM ${stock_valuation} v FULL JOIN sales USING (region, stock_sku)
         WHERE v.on_hand IS NOT NULL OR sold > 0
     )
SELECT region, stock_sku, on_hand, recent_units, on_hand::DOUBLE * 28 / nullif(recent_units, 0) AS cover_days,
       greatest(recent_units - on_hand, 0) AS reorder_units, (DATE '2025-06-30' - last_day)::INTEGER AS idle_days
FROM pools
