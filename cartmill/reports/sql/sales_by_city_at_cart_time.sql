-- Buyers, carts and sales by the city of the buyer's last registry record before each cart.
WITH carts AS (
    SELECT id, user_id, total, fetched_at
    FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
placed AS (
    SELECT user_id, total, u.address.city
    FROM carts c LEFT JOIN raw_users u ON u.id = user_id AND u.fetched_at <= c.fetched_at
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY u.fetched_at DESC, u.seq DESC) = 1
)
SELECT city, count(DISTINCT user_id) AS buyers, count(*) AS carts, coalesce(sum(total), 0) AS sales
FROM placed
GROUP BY city
