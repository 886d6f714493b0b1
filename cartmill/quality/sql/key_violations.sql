-- The key values that are null or repeated.
WITH keys (table_name, key_1, key_2, has_null) AS (
    SELECT 'carts_table', cart_id, product_id, cart_id IS NULL OR product_id IS NULL
    FROM carts_table
    UNION ALL SELECT 'users_table', user_id, NULL, user_id IS NULL FROM users_table
    UNION ALL SELECT 'products_table', product_id, NULL, product_id IS NULL FROM products_table
    UNION ALL SELECT 'raw_carts', id, NULL, id IS NULL FROM raw_carts
)
SELECT table_name, key_1, key_2, count(*) AS row_count,
    if(has_null, 'null_key', 'repeated') AS problem
FROM keys
GROUP BY table_name, key_1, key_2, has_null
HAVING has_null OR count(*) > 1
