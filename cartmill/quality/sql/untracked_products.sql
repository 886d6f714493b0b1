-- The sold products without a catalogue record.
WITH lines AS (
    SELECT seq, fetched_at, id AS cart_id, user_id, total AS total_cart_value, line_pos,
        line.id AS product_id, line.title, line.thumbnail, line.quantity, line.price
    FROM (
        SELECT *, generate_subscripts(products, 1)::INT - 1 AS line_pos, unnest(products) AS line
        FROM raw_carts
    )
)
SELECT product_id,
    regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name,
    regexp_replace(string_split(thumbnail, '/')[6], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS category,
    count(*) OVER product AS lines,
    coalesce(sum(quantity) OVER product, 0)::BIGINT AS units,
    min(price) OVER product AS min_price,
    max(price) OVER product AS max_price,
    coalesce(max(price) OVER product > 50, false) AS is_added
FROM lines ANTI JOIN raw_products ON product_id = raw_products.id
WHERE product_id IS NOT NULL
WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq, line_pos) = 1
