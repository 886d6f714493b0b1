-- The lines and revenue that each transaction table accepts, and rejects for each reason.
WITH judged AS (
    SELECT 'user_transactions' AS table_name, quantity, price,
        CASE
            WHEN l.user_id IS NULL OR cart_id IS NULL OR product_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY l.user_id, cart_id, product_id) > 1 THEN 'repeated_key'
            WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN length(first_name) > 255 THEN 'first_name_too_long'
            WHEN length(last_name) > 255 THEN 'last_name_too_long'
            WHEN length(gender) > 50 THEN 'gender_too_long'
            WHEN length(street) > 255 THEN 'street_too_long'
            WHEN length(city) > 255 THEN 'city_too_long'
            WHEN length(postal_code) > 20 THEN 'postal_code_too_long'
            ELSE 'accepted'
        END AS outcome
    FROM carts_table l LEFT JOIN users_table u ON l.user_id = u.user_id
    UNION ALL
    SELECT 'enriched_transactions', quantity, coalesce(l.price, p.price),
        CASE
            WHEN cart_id IS NULL OR product_id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY cart_id, product_id) > 1 THEN 'repeated_key'
            WHEN length(name) > 255 THEN 'name_too_long'
            WHEN length(category) > 255 THEN 'category_too_long'
            WHEN length(brand) > 255 THEN 'brand_too_long'
            ELSE 'accepted'
        END
    FROM carts_table l LEFT JOIN products_table p USING (product_id)
)
SELECT table_name, outcome, count(*) AS lines,
    coalesce(sum(quantity * price::DECIMAL(28, 2)), 0) AS revenue
FROM judged
GROUP BY ALL
