WITH days AS (
    SELECT ${fc_region} AS region, stock_sku, shipped_at::DATE AS ship_day, sum(qty * moq)::BIGINT AS units
    FROM ${first_shipments} JOIN ${first_products} USING (sku)
    WHERE qty > 0 AND moq > 0 GROUP BY ALL
)
SELECT d.*, sum(if(d.ship_day - e.ship_day < 7, e.units, 0))::BIGINT AS units_7d, sum(e.units)::BIGINT AS units_28d
FROM days d
JOIN days e ON e.region = d.region AND e.stock_sku = d.stock_sku AND d.ship_day - e.ship_day BETWEEN 0 AND 27
GROUP BY ALL
