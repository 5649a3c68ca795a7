WITH demand AS MATERIALIZED ${routed_demand},
     wanted AS (SELECT 'DEMAND' AS section, qty AS units, net_amt FROM demand),
     usual AS MATERIALIZED (
         FROM wanted UNION ALL SELECT if(billable, region, 'ERRORS'), abs(allocated), net_amt FROM ${served_lines}
     ),
     known_stock AS (
         WITH queue AS MATERIALIZED (
                  SELECT *, row_number() OVER (ORDER BY order_id, sku) AS turn
                  FROM demand WHERE qty > 0 AND region IS NOT NULL
              ),
              shelf AS (SELECT * REPLACE (coalesce(stock, 0) AS stock), seq AS place FROM stock),
              allocation AS (
                  SELECT * REPLACE (if(lot_seq IS NULL, -qty, allocated) AS allocated) FROM ${greedy_allocation}
              )
         FROM wanted UNION ALL SELECT if(billable, region, 'ERRORS'), abs(allocated), net_amt FROM ${line_prices}
     ),
     reports AS (
         SELECT unnest(['default', 'report_unserved', 'fail_on_duplicates']) AS setting, * FROM usual
         UNION ALL SELECT 'null_stock_as_zero', * FROM known_stock
         UNION ALL SELECT 'report_unserved', 'ERRORS', NULL, net_amt FROM ${unreported_demand}
     ),
     totals AS (
         SELECT setting, section, count(*) AS n, sum(units)::BIGINT AS units, sum(net_amt) AS amount
         FROM reports GROUP BY ALL
     ),
     duplicates AS (
         SELECT sku FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
         UNION ALL
         SELECT sku FROM ${order_net_amounts} WHERE order_id IS NOT NULL GROUP BY order_id, sku HAVING count(*) > 1
     ),
     cells AS (
         SELECT setting, if(setting = 'fail_on_duplicates', (SELECT count(*) FROM duplicates), 0) AS duplicate_keys,
                unnest(['DEMAND', 'MAHARASHTRA', 'KARNATAKA', 'GUJARAT', 'HARYANA', 'ERRORS']) AS section
         FROM unnest(['default', 'null_stock_as_zero', 'report_unserved', 'fail_on_duplicates']) s(setting)
     )
SELECT setting, section, if(duplicate_keys = 0, coalesce(n, 0), NULL) AS row_count,
       if(duplicate_keys = 0, coalesce(units, 0), NULL) AS units,
       if(duplicate_keys = 0, coalesce(amount, 0), NULL) AS net_amt, duplicate_keys
FROM cells LEFT JOIN totals USING (setting, section)
