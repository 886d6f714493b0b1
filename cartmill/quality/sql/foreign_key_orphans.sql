-- The users and products on cart lines that their tables lack.
SELECT 'user_id' AS column_name, user_id AS missing_id, count(*) AS lines,
    count(DISTINCT cart_id) AS carts, false AS expected
FROM carts_table ANTI JOIN users_table USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
UNION ALL
SELECT 'product_id', product_id, count(*), count(DISTINCT cart_id), coalesce(max(price), 0) <= 50
FROM carts_table ANTI JOIN products_table USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
