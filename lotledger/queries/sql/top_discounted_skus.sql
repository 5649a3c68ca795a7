WITH totals AS (
    SELECT region, sku, sum(allocated)::BIGINT AS units, sum(gross) AS gross,
           least(sum(least(floor(discount * 100 + 0.5), 1e19)::HUGEINT), 9223372036854775807)::BIGINT AS discount_cents
    FROM ${run_lines} WHERE billable GROUP BY ALL
)
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY discount_cents DESC, sku))::INTEGER AS rank_no,
       sku, units, gross, discount_cents
FROM totals QUALIFY rank_no <= 20
