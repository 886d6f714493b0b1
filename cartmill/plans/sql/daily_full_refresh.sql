-- The row count and sum of money of all eight tables, made from the responses alone.
WITH user_records AS (
    SELECT response_id, generate_subscripts(records, 1)::INT - 1 AS pos, unnest(records) AS r
    FROM (
        SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.users[*]') AS records
        FROM api_responses
        WHERE status_code = 200 AND url LIKE '%/users'
    )
),
product_records AS (
    SELECT response_id, generate_subscripts(records, 1)::INT - 1 AS pos, unnest(records) AS r
    FROM (
        SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.products[*]')
            AS records
        FROM api_responses
        WHERE status_code = 200 AND url LIKE '%/products'
    )
),
cart_records AS (
    SELECT response_id, generate_subscripts(records, 1)::INT - 1 AS pos, unnest(records) AS r
    FROM (
        SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.carts[*]') AS records
        FROM api_responses
        WHERE status_code = 200 AND url LIKE '%/carts'
    )
),
line_records AS (
    SELECT response_id, pos AS cart_pos, r, unnest(items) AS l,
        generate_subscripts(items, 1)::INT - 1 AS line_pos
    FROM (
        SELECT *, r -> '$.products[*]' AS items
        FROM cart_records
    )
),
parsed_users AS (
    SELECT response_id, pos AS record_pos,
        if(json_type(r, '$.id') LIKE '%BIGINT', TRY_CAST(r ->> '$.id' AS BIGINT), NULL) AS user_id,
        if(json_type(r, '$.firstName') = 'VARCHAR', r ->> '$.firstName', NULL) AS first_name,
        if(json_type(r, '$.lastName') = 'VARCHAR', r ->> '$.lastName', NULL) AS last_name,
        if(json_type(r, '$.gender') = 'VARCHAR', r ->> '$.gender', NULL) AS gender,
        if(json_type(r, '$.age') LIKE '%BIGINT', TRY_CAST(r ->> '$.age' AS INT), NULL) AS age,
        if(json_type(r, '$.address.address') = 'VARCHAR', r ->> '$.address.address', NULL)
            AS street,
        if(json_type(r, '$.address.city') = 'VARCHAR', r ->> '$.address.city', NULL) AS city,
        if(json_type(r, '$.address.postalCode') = 'VARCHAR', r ->> '$.address.postalCode', NULL)
            AS postal_code
    FROM user_records
),
parsed_products AS (
    SELECT [response_id, pos] AS seq,
        if(json_type(r, '$.id') LIKE '%BIGINT', TRY_CAST(r ->> '$.id' AS BIGINT), NULL)
            AS product_id,
        if(json_type(r, '$.title') = 'VARCHAR', r ->> '$.title', NULL) AS title,
        if(json_type(r, '$.category') = 'VARCHAR', r ->> '$.category', NULL) AS category,
        if(json_type(r, '$.brand') = 'VARCHAR', r ->> '$.brand', NULL) AS brand,
        TRY_CAST((r -> '$.price')::VARCHAR AS DECIMAL(10, 2)) AS price
    FROM product_records
),
lines AS (
    SELECT [response_id, cart_pos] AS seq, line_pos,
        if(json_type(r, '$.id') LIKE '%BIGINT', TRY_CAST(r ->> '$.id' AS BIGINT), NULL) AS cart_id,
        if(json_type(r, '$.userId') LIKE '%BIGINT', TRY_CAST(r ->> '$.userId' AS BIGINT), NULL)
            AS user_id,
        TRY_CAST((r -> '$.total')::VARCHAR AS DECIMAL(10, 2)) AS total_cart_value,
        if(json_type(l, '$.id') LIKE '%BIGINT', TRY_CAST(l ->> '$.id' AS BIGINT), NULL)
            AS product_id,
        if(json_type(l, '$.title') = 'VARCHAR', l ->> '$.title', NULL) AS title,
        if(json_type(l, '$.thumbnail') = 'VARCHAR', l ->> '$.thumbnail', NULL) AS thumbnail,
        if(json_type(l, '$.quantity') LIKE '%BIGINT', TRY_CAST(l ->> '$.quantity' AS INT), NULL)
            AS quantity,
        TRY_CAST((l -> '$.price')::VARCHAR AS DECIMAL(10, 2)) AS price
    FROM line_records
),
buyers AS (
    SELECT if(json_type(r, '$.userId') LIKE '%BIGINT', TRY_CAST(r ->> '$.userId' AS BIGINT), NULL)
        AS user_id
    FROM cart_records
),
registered AS (
    SELECT user_id, first_name, last_name, gender, age, street, city, postal_code
    FROM parsed_users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY response_id, record_pos) = 1
),
users AS (
    SELECT * FROM registered
    UNION ALL BY NAME
    (SELECT user_id FROM buyers EXCEPT SELECT user_id FROM registered)
),
candidates AS (
    SELECT 0 AS source, seq, 0 AS line_pos, product_id, title AS name, category, brand, price
    FROM parsed_products
    UNION ALL
    SELECT 1, seq, line_pos, product_id,
        regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
        regexp_replace(string_split(thumbnail, '/')[6], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        name, price
    FROM lines
),
products AS (
    SELECT product_id, name, nullif(category, '') AS category, brand, price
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
),
user_figures AS (
    SELECT user_id, first_name,
        (sign(mills) * (((2 * abs(mills) + n) // (2 * n) + 5) // 10))::BIGINT * 0.01
            AS total_spend,
        total_items, age, city
    FROM user_tallies
),
category_figures AS (
    SELECT category,
        ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10, 2)
            AS total_sales,
        total_items_sold
    FROM category_tallies
)
SELECT table_name, row_count, coalesce(money, 0)::DECIMAL(38, 2) AS money_sum
FROM (
    SELECT 'users_table', count(*), 0.00 FROM users
    UNION ALL SELECT 'products_table', count(*), sum(price) FROM products
    UNION ALL SELECT 'carts_table', count(*), sum(price) FROM lines
    UNION ALL SELECT 'user_transactions', count(*), sum(price) FROM transactions
    UNION ALL SELECT 'enriched_transactions', count(*), sum(price) FROM enriched
    UNION ALL SELECT 'user_summaries', count(*), sum(total_spend) FROM user_figures
    UNION ALL SELECT 'category_sales_summary', count(*), sum(total_sales) FROM category_figures
    UNION ALL SELECT 'cart_details', count(*), sum(price) FROM details
) totals (table_name, row_count, money)
