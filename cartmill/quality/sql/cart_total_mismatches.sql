-- The cart records whose total is not the sum of their lines, or cannot be checked.
WITH sums AS (
    SELECT seq, sum(line.quantity * line.price::DECIMAL(20, 2)) AS amount,
        bool_or(line.quantity IS NULL OR line.price IS NULL) AS has_gap
    FROM (SELECT seq, unnest(products) AS line FROM raw_carts)
    GROUP BY seq
),
carts AS (
    SELECT seq, id, total, if(has_gap, NULL, coalesce(amount, 0))::DECIMAL(38, 2) AS line_sum
    FROM raw_carts LEFT JOIN sums USING (seq)
)
SELECT seq, id AS cart_id,
    CASE
        WHEN line_sum IS NULL THEN 'incomplete'
        WHEN total IS NULL THEN 'no_total'
        ELSE 'mismatch'
    END AS problem,
    total AS stated_total, line_sum, (total - line_sum)::DECIMAL(38, 2) AS difference
FROM carts
WHERE (total = line_sum) IS NOT TRUE
