-- Every delivered line with its product's details.
WITH lines AS (
    SELECT seq, fetched_at, id AS cart_id, user_id, total AS total_cart_value, line_pos,
        line.id AS product_id, line.title, line.thumbnail, line.quantity, line.price
    FROM (
        SELECT *, generate_subscripts(products, 1)::INT - 1 AS line_pos, unnest(products) AS line
        FROM raw_carts
    )
)
SELECT seq, line_pos, cart_id, user_id, product_id, quantity, coalesce(l.price, p.price) AS price,
    total_cart_value, name AS product_name, category, brand
FROM lines l LEFT JOIN products_table p USING (product_id)
