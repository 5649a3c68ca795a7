WITH unreported AS (SELECT order_id, count(*) AS items FROM ${unreported_demand} GROUP BY ALL)
SELECT order_id,
       (sum(allocated) FILTER (billable))::BIGINT AS billed_units,
       sum(net_amt) FILTER (billable) AS billed_amt,
       sum(if(NOT billable AND NOT shortage, allocated, 0))::BIGINT AS rejected_units,
       sum(if(shortage, -allocated, 0))::BIGINT AS short_units,
       coalesce(items, 0) AS unreported_items
FROM ${run_lines} LEFT JOIN unreported USING (order_id)
GROUP BY order_id, items
HAVING bool_or(billable) AND (NOT bool_and(billable) OR items > 0)
