-- Each user's presence in the registry and in the carts.
WITH records AS (
    SELECT user_id, true AS is_cart, id AS cart_id, len(products) AS lines FROM raw_carts
    UNION ALL
    SELECT id, false, NULL, NULL FROM raw_users
)
SELECT user_id,
    CASE
        WHEN bool_and(is_cart) THEN 'unregistered'
        WHEN bool_or(is_cart) THEN 'registered_buyer'
        ELSE 'no_carts'
    END AS status,
    count(*) FILTER (NOT is_cart) AS registry_records,
    count(*) FILTER (is_cart) AS cart_records,
    count(DISTINCT cart_id) AS carts,
    coalesce(sum(lines), 0)::BIGINT AS lines
FROM records
WHERE user_id IS NOT NULL
GROUP BY user_id
