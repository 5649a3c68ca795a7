SELECT s.*, count(*) AS near_rows,
       bool_or(b.qty IS NOT DISTINCT FROM s.qty) AS same_qty, bool_or(b.fc IS NOT DISTINCT FROM s.fc) AS same_fc
FROM ${drop_already_billed} s
JOIN billed b ON upper(trim(b.order_id, ' ')) = upper(trim(s.order_id, ' '))
             AND upper(trim(b.sku, ' ')) = upper(trim(s.sku, ' '))
GROUP BY ALL
