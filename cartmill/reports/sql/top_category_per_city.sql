-- The category with the most revenue in each city.
WITH sales AS (
    SELECT cart_id, user_id, product_id, quantity, name, category, brand,
        quantity * coalesce(l.price, p.price)::DECIMAL(20, 2) AS amount
    FROM (SELECT DISTINCT * FROM carts_table) l LEFT JOIN products_table p USING (product_id)
),
cells AS (
    SELECT city, category, sum(amount)::DECIMAL(38, 2) AS revenue, count(DISTINCT user_id) AS buyers
    FROM sales JOIN users_table USING (user_id)
    WHERE city IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
    GROUP BY city, category
)
SELECT *, (sum(revenue) OVER (PARTITION BY city))::DECIMAL(38, 2) AS city_revenue,
    (count(*) OVER (PARTITION BY city))::INT AS categories
FROM cells
QUALIFY row_number() OVER (PARTITION BY city ORDER BY revenue DESC, category) = 1
