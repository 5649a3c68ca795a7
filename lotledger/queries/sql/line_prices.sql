-- Prices the enclosing statement's allocation.
WITH valued AS (
    SELECT * REPLACE (nullif(net_amt * allocated / qty, 'NaN'::DOUBLE) AS net_amt),
           nullif(mrp * allocated, 'NaN'::DOUBLE) AS gross
    FROM allocation
),
discounted AS (SELECT *, nullif(gross - net_amt, 'NaN'::DOUBLE) AS discount FROM valued)
SELECT *, coalesce(allocated > 0 AND net_amt <> 0 AND discount >= 0, false) AS billable FROM discounted
