SELECT column_name, raw_text, count(*) AS line_count, min(seq) AS first_seq
FROM (SELECT * FROM order_lines SEMI JOIN ${order_net_amounts} USING (seq))
UNPIVOT (raw_text FOR column_name IN (item_price, ship_price, wrap_price, item_promo, ship_promo))
WHERE NOT regexp_full_match(raw_text, '[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?[\s\v]*')
   OR isinf(try_cast(raw_text AS DOUBLE))
GROUP BY ALL
