-- user_summaries as made from the raw users and carts.
WITH lines AS (
    SELECT seq, fetched_at, id AS cart_id, user_id, total AS total_cart_value, line_pos,
        line.id AS product_id, line.title, line.thumbnail, line.quantity, line.price
    FROM (
        SELECT *, generate_subscripts(products, 1)::INT - 1 AS line_pos, unnest(products) AS line
        FROM raw_carts
    )
),
registered AS (
    SELECT id AS user_id, first_name, last_name, gender, age,
        address.address AS street, address.city, address.postal_code
    FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
users AS (
    SELECT * FROM registered
    UNION ALL BY NAME
    (SELECT user_id FROM raw_carts EXCEPT SELECT user_id FROM registered)
),
transactions AS (
    SELECT user_id, cart_id, first_name, last_name, gender, age, street, city, postal_code,
        product_id, quantity, price, total_cart_value
    FROM lines JOIN users USING (user_id)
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
