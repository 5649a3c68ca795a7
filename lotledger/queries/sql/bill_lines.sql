SELECT region, order_id, sku, qty, fc, moq, stock_sku, ship_state, net_amt, account_name, account_code,
       lot_seq, scancode, mrp, allocated, gross, discount
FROM ${booked_lines}
WHERE billable
