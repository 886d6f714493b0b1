-- Every line with the catalogue price that held when its cart was pulled.
WITH lines AS (
    SELECT seq, fetched_at, id AS cart_id, user_id, total AS total_cart_value, line_pos,
        line.id AS product_id, line.title, line.thumbnail, line.quantity, line.price
    FROM (
        SELECT *, generate_subscripts(products, 1)::INT - 1 AS line_pos, unnest(products) AS line
        FROM raw_carts
    )
)
SELECT l.seq, line_pos, cart_id, product_id, p.price AS catalogue_price,
    coalesce(l.price, p.price) AS price,
    CASE
        WHEN l.price IS NOT NULL THEN 'line'
        WHEN p.price IS NOT NULL THEN 'catalogue'
        ELSE 'none'
    END AS price_source
FROM lines l
LEFT JOIN (SELECT * FROM raw_products WHERE price IS NOT NULL) p
    ON p.id = l.product_id AND p.fetched_at <= l.fetched_at
QUALIFY row_number() OVER (PARTITION BY l.seq, line_pos ORDER BY p.fetched_at DESC, p.seq DESC) = 1
