-- Sales per brand, per category and in total.
WITH sales AS (
    SELECT cart_id, user_id, product_id, quantity, name, category, brand,
        quantity * coalesce(l.price, p.price)::DECIMAL(20, 2) AS amount
    FROM (SELECT DISTINCT * FROM carts_table) l LEFT JOIN products_table p USING (product_id)
)
SELECT CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END
        AS level,
    category, brand, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue, count(DISTINCT user_id) AS buyers
FROM sales
GROUP BY ROLLUP (category, brand)
