WITH queue AS MATERIALIZED ${parcel_demand},
     shelf AS (SELECT *, seq AS place FROM stock)
SELECT turn AS seq, region, stock_sku, lot_seq, shortage, scancode, allocated FROM ${greedy_allocation}
