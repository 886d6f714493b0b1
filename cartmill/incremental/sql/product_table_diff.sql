-- The products that a full replace would add, remove or change.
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
rebuilt AS (
    SELECT product_id, name, category, brand, price
    FROM candidates
    WHERE price > 50
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source, seq, line_pos) = 1
)
SELECT product_id,
    CASE
        WHEN o.product_id IS NULL THEN 'added'
        WHEN n.product_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    o.category AS old_category, n.category AS new_category,
    o.price AS old_price, n.price AS new_price
FROM products_table o FULL JOIN rebuilt n USING (product_id)
WHERE product_id IS NOT NULL
    AND (change <> 'changed' OR o.category IS DISTINCT FROM n.category
        OR o.price IS DISTINCT FROM n.price)
