-- The records of the usable products responses, strictly typed.
WITH product_records AS (
    SELECT response_id, generate_subscripts(records, 1)::INT - 1 AS pos, unnest(records) AS r
    FROM (
        SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.products[*]')
            AS records
        FROM api_responses
        WHERE status_code = 200 AND url LIKE '%/products'
    )
)
SELECT response_id, pos AS record_pos,
    if(json_type(r, '$.id') LIKE '%BIGINT', TRY_CAST(r ->> '$.id' AS BIGINT), NULL) AS product_id,
    if(json_type(r, '$.title') = 'VARCHAR', r ->> '$.title', NULL) AS title,
    if(json_type(r, '$.category') = 'VARCHAR', r ->> '$.category', NULL) AS category,
    if(json_type(r, '$.brand') = 'VARCHAR', r ->> '$.brand', NULL) AS brand,
    TRY_CAST((r -> '$.price')::VARCHAR AS DECIMAL(10, 2)) AS price
FROM product_records
