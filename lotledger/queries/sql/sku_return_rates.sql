WITH counted AS (SELECT * FROM tax_items WHERE order_id IS NOT NULL AND sku IS NOT NULL AND qty > 0),
     sales AS (
         SELECT order_id, sku, sum(qty) AS sold, coalesce(strftime(min(invoiced_on), '%Y-%m'), 'UNKNOWN') AS sale_month
         FROM counted WHERE txn_type = 'Shipment' AND report IN ('B2C', 'B2B')
         GROUP BY order_id, sku, report
         QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY report = 'B2B') = 1
     ),
     refunds AS (SELECT order_id, sku, sum(qty) AS refunded FROM counted WHERE txn_type = 'Refund' GROUP BY ALL)
SELECT sku, sale_month, count(*) AS item_count, count(refunded) AS refunded_items, sum(sold)::BIGINT AS sold_packs,
       sum(least(coalesce(refunded, 0), sold))::BIGINT AS refunded_packs, refunded_packs / sold_packs AS return_rate
FROM sales LEFT JOIN refunds USING (order_id, sku)
GROUP BY sku, sale_month
