-- Each user's first registry record, and a stub for each unregistered buyer.
WITH registered AS (
    SELECT id AS user_id, first_name, last_name, gender, age,
        address.address AS street, address.city, address.postal_code
    FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT *, false AS is_stub FROM registered WHERE user_id IS NOT NULL
UNION ALL BY NAME
SELECT DISTINCT user_id, true AS is_stub
FROM raw_carts ANTI JOIN registered USING (user_id)
WHERE user_id IS NOT NULL
