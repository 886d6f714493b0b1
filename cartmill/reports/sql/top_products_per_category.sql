-- The three products with the most revenue in each category.
WITH sales AS (
    SELECT cart_id, user_id, product_id, quantity, name, category, brand,
        quantity * coalesce(l.price, p.price)::DECIMAL(20, 2) AS amount
    FROM (SELECT DISTINCT * FROM carts_table) l LEFT JOIN products_table p USING (product_id)
),
sold AS (
    SELECT category, product_id, name, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT user_id) AS buyers
    FROM sales
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT AS place,
    product_id, name, revenue, units, buyers
FROM sold
QUALIFY place <= 3
