-- The category summary of all delivered lines.
WITH lines AS (
    SELECT seq, fetched_at, id AS cart_id, user_id, total AS total_cart_value, line_pos,
        line.id AS product_id, line.title, line.thumbnail, line.quantity, line.price
    FROM (
        SELECT *, generate_subscripts(products, 1)::INT - 1 AS line_pos, unnest(products) AS line
        FROM raw_carts
    )
),
category_tallies AS (
    SELECT category, count(*) AS lines, sum(quantity)::BIGINT AS total_items_sold,
        (sum(total_cart_value) * 100)::HUGEINT AS cents, nullif(count(total_cart_value), 0) AS n
    FROM lines JOIN products_table USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT category, lines,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10, 2)
        AS total_sales,
    total_items_sold
FROM category_tallies
