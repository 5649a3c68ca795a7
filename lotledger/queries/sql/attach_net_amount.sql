SELECT order_id, sku, packs, overflow, first(net_amt ORDER BY seq) AS net_amt, count(seq) AS price_rows
FROM ${consolidate} LEFT JOIN ${order_net_amounts} USING (order_id, sku)
GROUP BY ALL
