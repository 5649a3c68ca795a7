SELECT seq, order_id, sku, net_amt
FROM ${line_amounts}
WHERE contains(sku, 'FBA') AND status IN ('Shipping', 'Shipped')
