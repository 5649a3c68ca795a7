WITH listed AS (SELECT DISTINCT sku AS candidate, upper(trim(sku, ' ')) AS b FROM products WHERE sku IS NOT NULL),
     unlisted AS (
         SELECT sku, upper(trim(sku, ' ')) AS a, count(*) AS line_count
         FROM shipments ANTI JOIN products USING (sku) WHERE sku IS NOT NULL GROUP BY ALL
     ),
     -- DuckDB's own edit distance counts bytes, so one edit is spelled out by characters here.
     candidates AS (
         SELECT sku, candidate, (a <> b)::INTEGER AS distance
         FROM unlisted JOIN listed ON abs(length(a) - length(b)) <= 1
         WHERE list_bool_or([
             left(a, i) = left(b, i)
             AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2)) OR substr(a, i + 1) = substr(b, i + 2))
             FOR i IN range(length(a) + 1)
         ])
     )
SELECT sku, line_count, count(candidate) AS candidate_count,
       first(candidate ORDER BY distance, candidate) AS suggestion, min(distance) AS distance
FROM unlisted LEFT JOIN candidates USING (sku)
GROUP BY sku, line_count
