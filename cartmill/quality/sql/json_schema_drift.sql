-- A census of the records' keys and their JSON types.
WITH elements AS (
    SELECT collection, fetched_at,
        unnest(json_extract(json_extract(document, '/' || collection), '$[*]')) AS element
    FROM (
        SELECT regexp_extract(url, '/(users|products|carts)$', 1) AS collection, fetched_at,
            if(json_valid(body), body, NULL) AS document
        FROM api_responses
        WHERE status_code = 200 AND collection <> ''
    )
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY collection) AS total
    FROM elements
    WHERE json_type(element) = 'OBJECT'
),
members AS (
    SELECT collection, fetched_at, total, json_key,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number'
        END AS json_type
    FROM (
        SELECT *, unnest(json_keys(element)) AS json_key, unnest(json_type(element, '$.*')) AS kind
        FROM objects
    )
)
SELECT collection, json_key, json_type, count(*) AS records,
    (any_value(total) - sum(count(*)) OVER (PARTITION BY collection, json_key))::BIGINT AS lacking,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members
GROUP BY collection, json_key, json_type
