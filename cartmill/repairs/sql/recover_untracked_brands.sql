-- The longest catalogue brand that opens the title of each untracked product.
WITH lines AS (
    SELECT seq, fetched_at, id AS cart_id, user_id, total AS total_cart_value, line_pos,
        line.id AS product_id, line.title, line.thumbnail, line.quantity, line.price
    FROM (
        SELECT *, generate_subscripts(products, 1)::INT - 1 AS line_pos, unnest(products) AS line
        FROM raw_carts
    )
),
untracked AS (
    SELECT product_id, regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name
    FROM lines ANTI JOIN raw_products ON product_id = raw_products.id
    WHERE product_id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq, line_pos) = 1
),
brands AS (
    SELECT DISTINCT brand AS known FROM raw_products WHERE brand <> ''
)
SELECT product_id, name, coalesce(known, name) AS brand, known IS NOT NULL AS recovered
FROM untracked LEFT JOIN brands ON starts_with(lower(name) || ' ', lower(known) || ' ')
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY length(known) DESC, known) = 1
