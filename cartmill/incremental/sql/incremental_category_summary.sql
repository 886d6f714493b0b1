-- The category summary, recomputed in full over the merged lines.
WITH newest AS (
    SELECT * FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1
),
merged AS (
    SELECT product_id, quantity, total_cart_value
    FROM carts_table ANTI JOIN newest ON cart_id = newest.id
    UNION ALL
    SELECT line.id, line.quantity, total FROM (SELECT total, unnest(products) AS line FROM newest)
),
category_tallies AS (
    SELECT category, count(*) AS lines, sum(quantity)::BIGINT AS total_items_sold,
        (sum(total_cart_value) * 100)::HUGEINT AS cents, nullif(count(total_cart_value), 0) AS n
    FROM merged JOIN products_table USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT category, lines,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10, 2)
        AS total_sales,
    total_items_sold
FROM category_tallies
