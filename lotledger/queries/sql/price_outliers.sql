WITH priced AS (
    SELECT seq, n.order_id, n.sku, net_amt / qty AS pack_price
    FROM ${order_net_amounts} n JOIN order_lines USING (seq)
    WHERE net_amt > 0 AND qty > 0
),
usual AS (
    SELECT sku, list(pack_price ORDER BY pack_price)[(count(*) + 1) // 2] AS usual_price
    FROM priced GROUP BY sku HAVING count(*) >= 5
)
SELECT seq, order_id, sku, pack_price, usual_price, if(pack_price > usual_price, 'high', 'low') AS direction
FROM priced JOIN usual USING (sku)
WHERE pack_price > 3 * usual_price OR pack_price * 3 < usual_price
