-- Allocates and prices the enclosing statement's demand, batch by batch.
WITH queue AS MATERIALIZED (
         SELECT *, row_number() OVER (ORDER BY batch, order_id, sku) AS turn
         FROM demand WHERE qty > 0 AND region IS NOT NULL
     ),
     shelf AS (SELECT *, seq AS place FROM stock),
     allocation AS ${greedy_allocation}
SELECT * FROM ${line_prices}
