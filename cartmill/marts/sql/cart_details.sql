-- The lines of user_transactions whose cart and product belong to one user only.
WITH transactions AS (
    SELECT user_id, cart_id, first_name, last_name, gender, age, street, city, postal_code,
        product_id, quantity, price, total_cart_value
    FROM carts_table JOIN users_table USING (user_id)
    WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
        AND coalesce(length(gender), 0) <= 50 AND coalesce(length(postal_code), 0) <= 20
        AND greatest(length(first_name), length(last_name), length(street), length(city), 0) <= 255
    QUALIFY count(*) OVER (PARTITION BY user_id, cart_id, product_id) = 1
)
SELECT cart_id, user_id, product_id, quantity, price, total_cart_value
FROM transactions
QUALIFY count(*) OVER (PARTITION BY cart_id, product_id) = 1
