WITH named AS (
    SELECT order_id, upper(trim(ship_state, ' ')) AS name, 1 AS report FROM tax_b2c
    UNION ALL
    SELECT order_id, upper(trim(bill_state, ' ')), 2 FROM tax_b2b
)
SELECT order_id, list_sort(list(DISTINCT name) FILTER (name <> '')) AS states, state AS used_state,
       count(DISTINCT report) = 2 AS in_both_reports
FROM named JOIN ${resolve_state} USING (order_id)
GROUP BY order_id, state
HAVING len(states) > 1
