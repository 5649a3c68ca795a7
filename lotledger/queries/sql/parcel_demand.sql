-- Each unbilled shipment as a demand of its own, in units.
SELECT s.seq AS turn, ${fc_region} AS region, stock_sku, s.qty * moq AS qty
FROM ${drop_already_billed} s JOIN ${first_products} USING (sku)
WHERE s.qty * moq > 0 AND ${fc_region} IS NOT NULL
