SELECT region, order_id, sku, qty, fc, moq, stock_sku, ship_state, net_amt, account_name, account_code,
       lot_seq, shortage, scancode, mrp, allocated, gross, discount,
       [reason FOR reason IN [
           if(net_amt = 0, 'zero_amount', NULL),
           if(discount < 0, 'negative_discount', NULL),
           if(allocated < 0, 'shortage', NULL),
           if(net_amt IS NULL, 'null_amount', NULL),
           if(discount IS NULL, 'null_discount', NULL)
       ] IF reason IS NOT NULL] AS reasons
FROM ${booked_lines}
WHERE NOT billable
