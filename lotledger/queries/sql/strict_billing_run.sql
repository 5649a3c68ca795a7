WITH screened AS (
         SELECT *, CASE WHEN product_rows > 1 OR price_rows > 1 THEN 'duplicate_match'
                        WHEN qty <= 0 THEN 'no_quantity'
                        WHEN region IS NULL THEN 'unrouted'
                        WHEN coalesce(net_amt, 0) = 0 THEN 'no_amount' END AS doubt
         FROM ${match_counts}
     ),
     queue AS MATERIALIZED (
         SELECT *, row_number() OVER (ORDER BY order_id, sku) AS turn FROM screened WHERE doubt IS NULL
     ),
     shelf AS (SELECT * REPLACE (coalesce(stock, 0) AS stock), seq AS place FROM stock),
     allocation AS (
         SELECT * REPLACE (shortage OR lot_seq IS NULL AS shortage, if(lot_seq IS NULL, -qty, allocated) AS allocated)
         FROM ${greedy_allocation}
     )
SELECT order_id, sku, qty, lot_seq, shortage, allocated, net_amt, discount,
       if(billable, 'billable', 'rejected') AS status
FROM ${line_prices}
UNION ALL
SELECT order_id, sku, qty, NULL, false, NULL, net_amt, NULL, doubt FROM screened WHERE doubt IS NOT NULL
