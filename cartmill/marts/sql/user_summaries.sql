-- Each buyer's mean cart value over lines, to three decimals and then to two, and items.
WITH transactions AS (
    SELECT user_id, cart_id, first_name, last_name, gender, age, street, city, postal_code,
        product_id, quantity, price, total_cart_value
    FROM carts_table JOIN users_table USING (user_id)
    WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
        AND coalesce(length(gender), 0) <= 50 AND coalesce(length(postal_code), 0) <= 20
        AND greatest(length(first_name), length(last_name), length(street), length(city), 0) <= 255
    QUALIFY count(*) OVER (PARTITION BY user_id, cart_id, product_id) = 1
),
user_tallies AS (
    SELECT user_id, first_name, age, city, sum(quantity)::BIGINT AS total_items,
        (sum(total_cart_value) * 1000)::HUGEINT AS mills, nullif(count(total_cart_value), 0) AS n
    FROM transactions
    GROUP BY ALL
)
SELECT user_id, first_name,
    ((sign(mills) * (((2 * abs(mills) + n) // (2 * n) + 5) // 10))::BIGINT * 0.01)::DECIMAL(10, 2)
        AS total_spend,
    total_items, age, city
FROM user_tallies
