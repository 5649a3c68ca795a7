-- Every order line with its net amount.
WITH parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(raw, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                  AND isfinite(try_cast(raw AS DOUBLE))
             THEN try_cast(raw AS DOUBLE) ELSE 0 END
        FOR raw IN [item_price, ship_price, wrap_price, item_promo, ship_promo]
    ] AS amounts
    FROM order_lines
)
SELECT *, amounts[1] + amounts[2] + amounts[3] - amounts[4] - amounts[5] AS net_amt FROM parsed
