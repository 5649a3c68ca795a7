SELECT * FROM ${allocate_stock} WHERE shortage
