-- The season's totals, with each cart counted once.
WITH carts AS (
    SELECT cart_id, max(user_id) AS user_id, max(total_cart_value) AS value, sum(quantity) AS items
    FROM (SELECT DISTINCT * FROM carts_table WHERE cart_id IS NOT NULL)
    GROUP BY cart_id
),
totals AS (
    SELECT count(*) AS carts, count(DISTINCT user_id) AS buyers,
        coalesce(sum(value), 0)::DECIMAL(38, 2) AS total_sales,
        coalesce(sum(items), 0)::BIGINT AS total_items,
        (sum(value) * 100)::HUGEINT AS cents, nullif(count(value), 0) AS n
    FROM carts
)
SELECT carts, buyers, total_sales, total_items,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10, 2)
        AS mean_cart_value
FROM totals
