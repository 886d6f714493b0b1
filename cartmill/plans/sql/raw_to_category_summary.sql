-- category_sales_summary as made from the raw catalogue and carts.
WITH lines AS (
    SELECT seq, fetched_at, id AS cart_id, user_id, total AS total_cart_value, line_pos,
        line.id AS product_id, line.title, line.thumbnail, line.quantity, line.price
    FROM (
        SELECT *, generate_subscripts(products, 1)::INT - 1 AS line_pos, unnest(products) AS line
        FROM raw_carts
    )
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
category_tallies AS (
    SELECT category, count(*) AS lines, sum(quantity)::BIGINT AS total_items_sold,
        (sum(total_cart_value) * 100)::HUGEINT AS cents, nullif(count(total_cart_value), 0) AS n
    FROM lines JOIN products USING (product_id)
    WHERE length(category) <= 255
    GROUP BY category
)
SELECT category,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10, 2)
        AS total_sales,
    total_items_sold
FROM category_tallies
