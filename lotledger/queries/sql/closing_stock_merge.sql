WITH lines AS MATERIALIZED ${run_lines},
     lots AS (SELECT *, coalesce('code ' || scancode, 'row ' || seq) AS balance FROM stock),
     -- A demand row has visited every lot of its pool up to the last one on which it has a line.
     reach AS (SELECT turn, region, stock_sku, max(lot_seq) AS last_seq FROM lines GROUP BY ALL),
     openings AS (
         SELECT l.region, balance, first(l.stock ORDER BY r.turn, l.seq) AS opened_with
         FROM lots l
         JOIN reach r ON r.region = l.region AND r.stock_sku IS NOT DISTINCT FROM l.stock_sku AND l.seq <= r.last_seq
         GROUP BY ALL
     ),
     takes AS (
         SELECT l.region, balance, sum(allocated)::BIGINT AS taken
         FROM lots l JOIN lines ON lot_seq = l.seq WHERE allocated > 0 GROUP BY ALL
     )
SELECT seq, region, stock_sku, scancode, stock AS opening, coalesce(taken, 0) AS drawn,
       if(taken IS NULL, stock, opened_with - taken) AS closing
FROM lots LEFT JOIN openings USING (region, balance) LEFT JOIN takes USING (region, balance)
