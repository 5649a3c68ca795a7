WITH totals AS (
    SELECT region, reason, sku, count(*) AS line_count, sum(abs(allocated))::BIGINT AS units
    FROM (SELECT *, unnest(reasons) AS reason FROM ${error_report}) GROUP BY ALL
)
SELECT region, reason,
       (row_number() OVER (PARTITION BY region, reason ORDER BY line_count DESC, units DESC, sku))::INTEGER AS rank_no,
       sku, line_count, units,
       (sum(line_count) OVER (PARTITION BY region, reason))::BIGINT AS reason_lines,
       line_count / reason_lines AS line_share
FROM totals QUALIFY rank_no <= 10
