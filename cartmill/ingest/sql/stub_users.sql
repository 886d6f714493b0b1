-- The buyers without a registry record.
SELECT user_id, count(*) AS cart_records, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM raw_carts
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_users WHERE raw_users.id = user_id)
GROUP BY user_id
