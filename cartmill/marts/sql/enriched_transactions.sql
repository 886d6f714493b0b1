-- The lines with a valid key, with their product's details where these are known and fit.
SELECT cart_id, user_id, product_id, quantity, coalesce(l.price, p.price) AS price,
    total_cart_value, name AS product_name, category, brand
FROM carts_table l LEFT JOIN products_table p USING (product_id)
WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
    AND greatest(length(name), length(category), length(brand), 0) <= 255
QUALIFY count(*) OVER (PARTITION BY cart_id, product_id) = 1
