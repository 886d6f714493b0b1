-- The clusters of accounts that share a name and an address, by brute force.
WITH RECURSIVE accounts AS (
    SELECT user_id,
        nullif(lower(regexp_replace(
            COLUMNS(['first_name', 'last_name', 'street', 'postal_code']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        )), '')
    FROM users_table
),
links AS (
    SELECT a.user_id AS one, b.user_id AS another
    FROM accounts a JOIN accounts b USING (last_name, postal_code)
    WHERE a.user_id <> b.user_id AND (a.first_name = b.first_name OR a.street = b.street)
),
reach AS (
    SELECT one AS user_id, one AS other FROM links
    UNION
    SELECT another, other FROM reach JOIN links ON one = user_id WHERE other < another
)
SELECT user_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reach
GROUP BY user_id
