-- The texts and item counts that their declared types cannot hold.
WITH sizes (table_name, row_id, column_name, found, allowed) AS (
    SELECT 'carts_table', user_id, 'quantity', sum(quantity), 2147483647
    FROM carts_table GROUP BY user_id
    UNION ALL
    SELECT 'users_table', user_id, 'first_name', length(first_name), 255 FROM users_table
    UNION ALL
    SELECT 'users_table', user_id, 'last_name', length(last_name), 255 FROM users_table
    UNION ALL
    SELECT 'users_table', user_id, 'gender', length(gender), 50 FROM users_table
    UNION ALL
    SELECT 'users_table', user_id, 'street', length(street), 255 FROM users_table
    UNION ALL
    SELECT 'users_table', user_id, 'city', length(city), 255 FROM users_table
    UNION ALL
    SELECT 'users_table', user_id, 'postal_code', length(postal_code), 20 FROM users_table
    UNION ALL
    SELECT 'products_table', product_id, 'name', length(name), 255 FROM products_table
    UNION ALL
    SELECT 'products_table', product_id, 'category', length(category), 255 FROM products_table
    UNION ALL
    SELECT 'products_table', product_id, 'brand', length(brand), 255 FROM products_table
)
SELECT table_name, row_id, column_name, found::BIGINT AS found, allowed::BIGINT AS allowed
FROM sizes
WHERE row_id IS NOT NULL AND found NOT BETWEEN -allowed - 1 AND allowed
