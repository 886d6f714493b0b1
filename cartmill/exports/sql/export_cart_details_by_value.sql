-- The lines with a buyer and a valid key, numbered from the most valuable cart down.
SELECT row_number() OVER (ORDER BY total_cart_value DESC NULLS LAST, cart_id, product_id) AS row_no,
    cart_id, user_id, product_id, quantity, price, total_cart_value
FROM (SELECT * FROM carts_table QUALIFY count(*) OVER (PARTITION BY cart_id, product_id) = 1)
WHERE cart_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
