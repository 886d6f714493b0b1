-- Each buyer's total spend and rank by it.
WITH carts AS (
    SELECT cart_id, max(user_id) AS user_id, max(total_cart_value) AS value, sum(quantity) AS items
    FROM (SELECT DISTINCT * FROM carts_table WHERE cart_id IS NOT NULL)
    GROUP BY cart_id
)
SELECT user_id, first_name, city, count(*) AS carts,
    coalesce(sum(value), 0)::DECIMAL(38, 2) AS total_spend,
    coalesce(sum(items), 0)::BIGINT AS total_items,
    max(value) AS largest_cart,
    rank() OVER (ORDER BY total_spend DESC) AS spend_rank
FROM carts LEFT JOIN users_table USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, first_name, city
