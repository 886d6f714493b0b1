-- The ten categories with the most revenue.
WITH sales AS (
    SELECT cart_id, user_id, product_id, quantity, name, category, brand,
        quantity * coalesce(l.price, p.price)::DECIMAL(20, 2) AS amount
    FROM (SELECT DISTINCT * FROM carts_table) l LEFT JOIN products_table p USING (product_id)
),
categories AS (
    SELECT category, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT cart_id) AS carts
    FROM sales
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT (row_number() OVER (ORDER BY revenue DESC, category))::INT AS place, *,
    revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM categories
QUALIFY place <= 10
