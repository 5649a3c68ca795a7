SELECT order_id, sku, region, stock_sku, qty, lot_seq, shortage, scancode, mrp, allocated FROM ${run_lines}
