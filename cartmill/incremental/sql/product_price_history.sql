-- Each product's unbroken spells at one price.
WITH states AS (
    SELECT id AS product_id, fetched_at, price
    FROM raw_products
    WHERE id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY seq DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at)
)
SELECT product_id, (row_number() OVER by_time)::INT AS version, price,
    fetched_at AS valid_from, lead(fetched_at) OVER by_time AS valid_to,
    lead(fetched_at) OVER by_time IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY product_id ORDER BY fetched_at)
