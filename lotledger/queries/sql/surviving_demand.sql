-- The served rows of the enclosing statement's demand that get no line with a price error.
SELECT * FROM demand SEMI JOIN (
    SELECT order_id, sku FROM ${served_lines} GROUP BY ALL HAVING bool_and(billable OR shortage)
) USING (order_id, sku)
