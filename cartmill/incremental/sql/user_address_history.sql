-- Each user's unbroken stays at one address.
WITH states AS (
    SELECT id AS user_id, fetched_at, [address.address, address.city, address.postal_code] AS state
    FROM raw_users
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY seq DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY fetched_at)
)
SELECT user_id, (row_number() OVER by_time)::INT AS version, state[1] AS street,
    state[2] AS city, state[3] AS postal_code,
    fetched_at AS valid_from, lead(fetched_at) OVER by_time AS valid_to,
    lead(fetched_at) OVER by_time IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY user_id ORDER BY fetched_at)
