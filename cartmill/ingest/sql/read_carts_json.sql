-- The lines of the usable carts responses; a cart without lines keeps one row.
WITH cart_records AS (
    SELECT response_id, generate_subscripts(records, 1)::INT - 1 AS pos, unnest(records) AS r
    FROM (
        SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.carts[*]') AS records
        FROM api_responses
        WHERE status_code = 200 AND url LIKE '%/carts'
    )
),
line_records AS (
    SELECT response_id, pos AS cart_pos, r, unnest(items) AS l,
        if(len(r -> '$.products[*]') > 0, generate_subscripts(items, 1)::INT - 1, NULL) AS line_pos
    FROM (
        SELECT *, if(len(r -> '$.products[*]') > 0, r -> '$.products[*]', [NULL]) AS items
        FROM cart_records
    )
)
SELECT response_id, cart_pos, line_pos,
    if(json_type(r, '$.id') LIKE '%BIGINT', TRY_CAST(r ->> '$.id' AS BIGINT), NULL) AS cart_id,
    if(json_type(r, '$.userId') LIKE '%BIGINT', TRY_CAST(r ->> '$.userId' AS BIGINT), NULL)
        AS user_id,
    TRY_CAST((r -> '$.total')::VARCHAR AS DECIMAL(10, 2)) AS total_cart_value,
    if(json_type(l, '$.id') LIKE '%BIGINT', TRY_CAST(l ->> '$.id' AS BIGINT), NULL) AS product_id,
    if(json_type(l, '$.title') = 'VARCHAR', l ->> '$.title', NULL) AS title,
    if(json_type(l, '$.thumbnail') = 'VARCHAR', l ->> '$.thumbnail', NULL) AS thumbnail,
    if(json_type(l, '$.quantity') LIKE '%BIGINT', TRY_CAST(l ->> '$.quantity' AS INT), NULL)
        AS quantity,
    TRY_CAST((l -> '$.price')::VARCHAR AS DECIMAL(10, 2)) AS price
FROM line_records
