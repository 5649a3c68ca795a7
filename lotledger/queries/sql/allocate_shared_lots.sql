SELECT l.*
FROM ${allocate_stock} l
JOIN ${shared_lot_components} c ON c.region = l.region AND c.stock_sku IS NOT DISTINCT FROM l.stock_sku
WHERE pool_count > 1
