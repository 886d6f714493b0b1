-- The products that earned anything, classed by their running share of revenue.
WITH sales AS (
    SELECT cart_id, user_id, product_id, quantity, name, category, brand,
        quantity * coalesce(l.price, p.price)::DECIMAL(20, 2) AS amount
    FROM (SELECT DISTINCT * FROM carts_table) l LEFT JOIN products_table p USING (product_id)
),
earners AS (
    SELECT product_id, sum(amount)::DECIMAL(38, 2) AS revenue
    FROM sales
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue > 0
)
SELECT product_id, row_number() OVER best_first AS place, revenue,
    (sum(revenue) OVER best_first)::DECIMAL(38, 2) AS running_revenue,
    CASE
        WHEN (running_revenue - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
        WHEN (running_revenue - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM earners
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
