-- Each user's first registry record, and the bare id of each unregistered buyer.
WITH registered AS (
    SELECT id AS user_id, first_name, last_name, gender, age,
        address.address AS street, address.city, address.postal_code
    FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT * FROM registered
UNION ALL BY NAME
(SELECT user_id FROM raw_carts EXCEPT SELECT user_id FROM registered)
