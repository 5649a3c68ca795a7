SELECT d.order_id, sku, qty, d.fc, moq, stock_sku, ship_state, net_amt, account_name, account_code
FROM ${routed_demand} d
JOIN ${classify_accounts} a ON a.seq = d.first_seq
