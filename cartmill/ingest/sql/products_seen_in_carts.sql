-- Each product as its first cart line priced above 50 tells it.
WITH lines AS (
    SELECT seq, generate_subscripts(products, 1) AS line_pos, unnest(products) AS line
    FROM raw_carts
),
first_lines AS (
    SELECT line.id AS product_id, line.title AS name,
        string_split(line.thumbnail, '/')[6] AS category, line.title AS brand, line.price
    FROM lines
    WHERE line.price > 50
    QUALIFY row_number() OVER (PARTITION BY line.id ORDER BY seq, line_pos) = 1
)
SELECT product_id,
    regexp_replace(
        COLUMNS(['name', 'category', 'brand']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    ),
    price
FROM first_lines
