-- Serves the enclosing statement's queue (turn, region, stock_sku, qty) from its shelf (stock rows with a place).
-- Every step of the recursion is one visit of a demand row to a lot, in each group of competing pools.
WITH RECURSIVE
visits AS MATERIALIZED (
    SELECT (c.region, c.component_id)::VARCHAR AS rivals, q.turn, q.qty, l.seq AS lot_seq, l.scancode, l.stock,
           CASE WHEN NOT isnan(l.mrp) THEN l.mrp END AS mrp,
           coalesce('code ' || l.scancode, 'row ' || l.seq) AS balance,
           row_number() OVER (PARTITION BY rivals ORDER BY q.turn, l.place) AS step,
           l.place = max(l.place) OVER (PARTITION BY q.turn) AS is_last
    FROM queue q
    JOIN shelf l ON l.region = q.region AND l.stock_sku IS NOT DISTINCT FROM q.stock_sku
    JOIN ${shared_lot_components} c ON c.region = q.region AND c.stock_sku IS NOT DISTINCT FROM q.stock_sku
),
walk AS (
    SELECT DISTINCT rivals, 0::BIGINT AS step, NULL::BIGINT AS turn, 0::BIGINT AS taken, 0::BIGINT AS unmet,
           MAP {}::MAP(VARCHAR, BIGINT) AS balances
    FROM visits
    UNION ALL
    SELECT rivals, step, turn, take, need - take,
           CASE WHEN need > 0 THEN map_concat(balances, MAP {balance: held - take}) ELSE balances END
    FROM (
        SELECT v.rivals, v.step, v.turn, v.balance, w.balances,
               CASE WHEN v.turn = w.turn THEN w.unmet ELSE v.qty END AS need,
               CASE WHEN map_contains(w.balances, v.balance) THEN w.balances[v.balance] ELSE v.stock END AS held,
               greatest(least(need, coalesce(held, need)), 0) AS take
        FROM walk w JOIN visits v ON v.rivals = w.rivals AND v.step = w.step + 1
    )
),
outcome AS (SELECT v.*, w.taken, w.unmet FROM visits v JOIN walk w USING (rivals, step)),
draws AS (
    SELECT turn, lot_seq, false AS shortage, scancode, mrp, taken AS allocated FROM outcome WHERE taken > 0
    UNION ALL
    SELECT turn, lot_seq, true, scancode, mrp, -unmet FROM outcome WHERE is_last AND unmet > 0
)
SELECT q.*, lot_seq, coalesce(shortage, false) AS shortage, scancode, mrp, coalesce(allocated, q.qty) AS allocated
FROM queue q LEFT JOIN draws USING (turn)
