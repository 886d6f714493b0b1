-- users_table with the newest registry records and the new buyers merged in.
WITH target AS (
    SELECT user_id, first_name, last_name, gender, age, street, city, postal_code
    FROM users_table
    WHERE user_id IS NOT NULL
),
newest AS (
    SELECT id AS user_id, first_name, last_name, gender, age,
        address.address AS street, address.city, address.postal_code
    FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1
),
merged AS (
    SELECT * FROM newest
    UNION ALL BY NAME
    SELECT * FROM target ANTI JOIN newest USING (user_id)
    UNION ALL BY NAME
    SELECT DISTINCT user_id
    FROM raw_carts ANTI JOIN newest USING (user_id) ANTI JOIN target USING (user_id)
)
SELECT *,
    CASE
        WHEN user_id NOT IN (SELECT user_id FROM target) THEN 'inserted'
        WHEN user_id IN (SELECT user_id FROM (FROM merged EXCEPT FROM target)) THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM merged
WHERE user_id IS NOT NULL
