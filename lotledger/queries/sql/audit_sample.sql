SELECT region, account_code, order_id, units, net_amt,
       count(*) OVER (PARTITION BY region, account_code) AS stratum_size,
       stratum_size / ((stratum_size + 49) // 50) AS weight
FROM ${order_invoices}
QUALIFY row_number() OVER (PARTITION BY region, account_code ORDER BY sha256('audit:' || order_id), order_id)
        <= (stratum_size + 49) // 50
