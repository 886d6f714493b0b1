-- Each city's returning, new and lapsed buyers.
WITH earlier AS (
    SELECT DISTINCT user_id FROM carts_table WHERE user_id IS NOT NULL
),
later AS (
    SELECT DISTINCT user_id
    FROM raw_carts ANTI JOIN carts_table ON id = cart_id
    WHERE id IS NOT NULL AND user_id IS NOT NULL
),
registered AS (
    SELECT id AS user_id, address.city
    FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT coalesce(registered.city, stored.city) AS city,
    count(*) FILTER (earlier.user_id = later.user_id) AS returning_buyers,
    count(*) FILTER (earlier.user_id IS NULL) AS new_buyers,
    count(*) FILTER (later.user_id IS NULL) AS lapsed_buyers
FROM earlier FULL JOIN later USING (user_id)
LEFT JOIN registered USING (user_id)
LEFT JOIN users_table stored USING (user_id)
GROUP BY 1
