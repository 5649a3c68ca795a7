WITH routed AS (
    SELECT seq, order_id, fc, ${fc_region} AS region, state AS ship_state
    FROM shipments LEFT JOIN ${resolve_state} USING (order_id)
)
SELECT *,
       CASE WHEN upper(ship_state) = region THEN 'AMAZON(' || region || ')' ELSE 'AMAZON(OMS)' END AS account_name,
       CASE if(upper(ship_state) = region, region, NULL)
           WHEN 'MAHARASHTRA' THEN '1234567890'
           WHEN 'KARNATAKA' THEN '1234567892'
           WHEN 'HARYANA' THEN '1234567893'
           WHEN 'GUJARAT' THEN '1234567894'
           ELSE '1234567891'
       END AS account_code
FROM routed
