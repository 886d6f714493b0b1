-- What each price threshold keeps and loses.
WITH thresholds AS (
    SELECT unnest([0, 25, 50, 100, 250, 1000]) AS threshold
),
lines AS (
    SELECT unnest(products, recursive := true) FROM raw_carts
),
kept AS (
    SELECT DISTINCT threshold, id
    FROM (SELECT id, price FROM lines UNION ALL SELECT id, price FROM raw_products)
    JOIN thresholds ON price > threshold
    WHERE id IS NOT NULL
),
judged AS (
    SELECT threshold, quantity * price::DECIMAL(20, 2) AS revenue, kept.id IS NOT NULL AS is_kept
    FROM (SELECT *, unnest((SELECT list(threshold) FROM thresholds)) AS threshold FROM lines)
    LEFT JOIN kept USING (threshold, id)
)
SELECT threshold,
    (SELECT count(*) FROM kept WHERE kept.threshold = thresholds.threshold) AS products,
    count(*) FILTER (is_kept) AS covered_lines,
    count(*) FILTER (NOT is_kept) AS lost_lines,
    coalesce(sum(revenue) FILTER (is_kept), 0)::DECIMAL(38, 2) AS covered_revenue,
    coalesce(sum(revenue) FILTER (NOT is_kept), 0)::DECIMAL(38, 2) AS lost_revenue
FROM thresholds LEFT JOIN judged USING (threshold)
GROUP BY threshold
