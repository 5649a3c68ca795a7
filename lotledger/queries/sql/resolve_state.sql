WITH consumer AS (SELECT * FROM tax_b2c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
     business AS (SELECT * FROM tax_b2b QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT order_id,
       coalesce(ship_state, bill_state) AS state,
       CASE WHEN ship_state IS NOT NULL THEN 'B2C' WHEN bill_state IS NOT NULL THEN 'B2B' END AS source
FROM consumer FULL JOIN business USING (order_id)
WHERE order_id IS NOT NULL
