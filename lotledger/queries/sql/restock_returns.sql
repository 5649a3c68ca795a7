WITH billable AS MATERIALIZED (SELECT * FROM ${run_lines} WHERE billable),
     closed AS MATERIALIZED (SELECT *, coalesce('code ' || scancode, 'row ' || seq) AS balance FROM ${closing_stock_merge}),
     returns AS (
         SELECT region, balance, sum(units)::BIGINT AS units FROM ${refund_takes} JOIN closed ON seq = lot_seq GROUP BY ALL
     )
SELECT seq, region, stock_sku, scancode, drawn, closing, coalesce(units, 0) AS returned, closing + returned AS new_stock
FROM closed LEFT JOIN returns USING (region, balance)
