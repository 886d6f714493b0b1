-- Each category's mean cart value over lines, and items sold.
WITH category_tallies AS (
    SELECT category, count(*) AS lines, sum(quantity)::BIGINT AS total_items_sold,
        (sum(total_cart_value) * 100)::HUGEINT AS cents, nullif(count(total_cart_value), 0) AS n
    FROM carts_table JOIN products_table USING (product_id)
    WHERE length(category) <= 255
    GROUP BY category
)
SELECT category,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10, 2)
        AS total_sales,
    total_items_sold
FROM category_tallies
