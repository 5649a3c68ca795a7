SELECT seq, shipment_id, order_id, sku, qty, fc FROM ${first_shipments} SEMI JOIN ${drop_already_billed} USING (seq)
