-- The keys that the parsers read and that some records or lines of a response lack.
WITH required(collection, prefix, paths) AS (
    VALUES
        ('users', '', ['id', 'firstName', 'lastName', 'gender', 'age', 'address.address',
                       'address.city', 'address.postalCode']),
        ('products', '', ['id', 'title', 'category', 'brand', 'price']),
        ('carts', '', ['id', 'userId', 'total', 'products']),
        ('carts', 'products.', ['id', 'title', 'thumbnail', 'quantity', 'price'])
),
records AS (
    SELECT response_id, collection, '' AS prefix,
        unnest(json_extract(json_extract(document, '/' || collection), '$[*]')) AS element
    FROM (
        SELECT response_id, regexp_extract(url, '/(users|products|carts)$', 1) AS collection,
            if(json_valid(body), body, NULL) AS document
        FROM api_responses
        WHERE status_code = 200 AND collection <> ''
    )
),
checked AS (
    SELECT * FROM records
    UNION ALL
    SELECT response_id, collection, 'products.', unnest(json_extract(element, '$.products[*]'))
    FROM records
)
SELECT response_id, prefix || path AS json_key, collection, count(*) AS checked,
    count(*) FILTER (NOT coalesce(json_exists(element, '$.' || path), false)) AS lacking,
    collection = 'carts' OR lacking = count(*) AS fatal
FROM checked
JOIN (SELECT collection, prefix, unnest(paths) AS path FROM required) USING (collection, prefix)
GROUP BY response_id, json_key, collection
HAVING lacking > 0
