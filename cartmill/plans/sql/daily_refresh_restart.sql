-- The row count of all eight tables, and the attempt that publishes each.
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
candidates AS (
    SELECT 0 AS source, seq, 0 AS line_pos, id AS product_id, title AS name, category, brand, price
    FROM raw_products
    UNION ALL
    SELECT 1, seq, line_pos, product_id,
        regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
        regexp_replace(string_split(thumbnail, '/')[6], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        name, price
    FROM lines
),
products AS (
    SELECT product_id, name, category, brand, price
    FROM candidates
    WHERE price > 50
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source, seq, line_pos) = 1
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
enriched AS (
    SELECT cart_id, user_id, product_id, quantity, coalesce(l.price, p.price) AS price,
        total_cart_value, name AS product_name, category, brand
    FROM lines l LEFT JOIN products p USING (product_id)
    WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
        AND greatest(length(name), length(category), length(brand), 0) <= 255
    QUALIFY count(*) OVER (PARTITION BY cart_id, product_id) = 1
),
details AS (
    SELECT cart_id, user_id, product_id, quantity, price, total_cart_value
    FROM transactions
    QUALIFY count(*) OVER (PARTITION BY cart_id, product_id) = 1
),
user_tallies AS (
    SELECT user_id, first_name, age, city, sum(quantity)::BIGINT AS total_items,
        (sum(total_cart_value) * 1000)::HUGEINT AS mills, nullif(count(total_cart_value), 0) AS n
    FROM transactions
    GROUP BY ALL
),
category_tallies AS (
    SELECT category, count(*) AS lines, sum(quantity)::BIGINT AS total_items_sold,
        (sum(total_cart_value) * 100)::HUGEINT AS cents, nullif(count(total_cart_value), 0) AS n
    FROM lines JOIN products USING (product_id)
    WHERE length(category) <= 255
    GROUP BY category
)
SELECT *
FROM (
    SELECT 'users_table', 1, count(*) FROM users
    UNION ALL SELECT 'products_table', 1, count(*) FROM products
    UNION ALL SELECT 'carts_table', 1, count(*) FROM lines
    UNION ALL SELECT 'user_transactions', 2, count(*) FROM transactions
    UNION ALL SELECT 'enriched_transactions', 2, count(*) FROM enriched
    UNION ALL SELECT 'user_summaries', 2, count(*) FROM user_tallies
    UNION ALL SELECT 'category_sales_summary', 2, count(*) FROM category_tallies
    UNION ALL SELECT 'cart_details', 2, count(*) FROM details
) published (table_name, attempt, row_count)
