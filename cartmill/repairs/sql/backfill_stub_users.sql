-- This season's users, with details from the registry or else from last season.
WITH registered AS (
    SELECT id AS user_id, first_name, last_name, gender, age,
        address.address AS street, address.city, address.postal_code
    FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT *, 'registry' AS source FROM registered WHERE user_id IS NOT NULL
UNION ALL
SELECT user_id, first_name, last_name, gender, age, street, city, postal_code,
    if(coalesce(first_name, last_name, gender, age::VARCHAR, street, city, postal_code) IS NULL,
        'stub', 'history')
FROM (SELECT user_id FROM raw_carts EXCEPT SELECT id FROM raw_users)
LEFT JOIN users_table USING (user_id)
WHERE user_id IS NOT NULL
