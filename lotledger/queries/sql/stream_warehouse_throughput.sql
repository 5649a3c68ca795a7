SELECT fc, shipped_at::DATE AS ship_day, count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS packs,
       count(*) FILTER (reported_at > shipped_at + INTERVAL 24 HOURS) AS late_lines
FROM shipments WHERE shipped_at IS NOT NULL GROUP BY ALL
