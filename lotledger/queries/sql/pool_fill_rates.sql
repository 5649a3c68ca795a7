SELECT region, stock_sku, count(*) FILTER (is_first) AS demand_rows, sum(if(is_first, qty, 0))::BIGINT AS demanded,
       sum(if(lot_seq IS NOT NULL AND allocated > 0, allocated, 0))::BIGINT AS filled,
       sum(if(lot_seq IS NULL, allocated, 0))::BIGINT AS unbacked,
       sum(if(shortage, -allocated, 0))::BIGINT AS short_units,
       count(*) FILTER (shortage) AS short_rows,
       min(order_id) FILTER (shortage) AS first_short_order,
       filled / demanded AS fill_rate
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, sku) = 1 AS is_first FROM ${allocate_stock})
GROUP BY region, stock_sku
