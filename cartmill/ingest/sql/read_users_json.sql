-- The records of the usable users responses, flattened and strictly typed.
WITH user_records AS (
    SELECT response_id, generate_subscripts(records, 1)::INT - 1 AS pos, unnest(records) AS r
    FROM (
        SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.users[*]') AS records
        FROM api_responses
        WHERE status_code = 200 AND url LIKE '%/users'
    )
)
SELECT response_id, pos AS record_pos,
    if(json_type(r, '$.id') LIKE '%BIGINT', TRY_CAST(r ->> '$.id' AS BIGINT), NULL) AS user_id,
    if(json_type(r, '$.firstName') = 'VARCHAR', r ->> '$.firstName', NULL) AS first_name,
    if(json_type(r, '$.lastName') = 'VARCHAR', r ->> '$.lastName', NULL) AS last_name,
    if(json_type(r, '$.gender') = 'VARCHAR', r ->> '$.gender', NULL) AS gender,
    if(json_type(r, '$.age') LIKE '%BIGINT', TRY_CAST(r ->> '$.age' AS INT), NULL) AS age,
    if(json_type(r, '$.address.address') = 'VARCHAR', r ->> '$.address.address', NULL) AS street,
    if(json_type(r, '$.address.city') = 'VARCHAR', r ->> '$.address.city', NULL) AS city,
    if(json_type(r, '$.address.postalCode') = 'VARCHAR', r ->> '$.address.postalCode', NULL)
        AS postal_code
FROM user_records
