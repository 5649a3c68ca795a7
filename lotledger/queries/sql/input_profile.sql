WITH cells AS (
    SELECT 'shipments' AS table_name, column_name, v FROM shipments
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, sku, fc))
    UNION ALL SELECT 'billed', column_name, v FROM billed
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, sku, fc))
    UNION ALL SELECT 'products', column_name, v FROM products
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (sku, stock_sku, title, category))
    UNION ALL SELECT 'order_lines', column_name, v FROM order_lines
        UNPIVOT INCLUDE NULLS (
            v FOR column_name IN (order_id, sku, status, item_price, ship_price, wrap_price, item_promo, ship_promo)
        )
    UNION ALL SELECT 'tax_b2c', column_name, v FROM tax_b2c
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, ship_state, postal_code, txn_type))
    UNION ALL SELECT 'tax_b2b', column_name, v FROM tax_b2b
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, bill_state, postal_code, txn_type))
    UNION ALL SELECT 'stock', column_name, v FROM stock
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (region, stock_sku, scancode))
),
text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE data_type = 'VARCHAR'
      AND table_name IN ('shipments', 'billed', 'products', 'order_lines', 'tax_b2c', 'tax_b2b', 'stock')
)
SELECT table_name, column_name,
       count(c.table_name) AS row_count,
       count(c.table_name) - count(v) AS null_count,
       count(*) FILTER (trim(v, ' ') = '') AS blank_count,
       count(*) FILTER (trim(v, ' ') NOT IN ('', v)) AS padded_count,
       count(DISTINCT v) AS distinct_count,
       max(length(v))::INTEGER AS max_length
FROM text_columns LEFT JOIN cells c USING (table_name, column_name)
GROUP BY ALL
