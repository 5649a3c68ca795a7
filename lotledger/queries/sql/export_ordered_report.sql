SELECT section,
       row_number() OVER (
           PARTITION BY section
           ORDER BY list_position(['MAHARASHTRA', 'KARNATAKA', 'GUJARAT', 'HARYANA'], region),
                    shortage, order_id, sku, lot_seq
       ) AS sort_no,
       order_id, sku, ship_state, account_code, lot_seq, scancode, allocated, net_amt, discount
FROM ${report_sections}
