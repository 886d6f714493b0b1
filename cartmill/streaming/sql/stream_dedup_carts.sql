-- Each cart's first record, and its number of deliveries.
SELECT id AS cart_id, seq, user_id, total, fetched_at,
    coalesce(len(products), 0)::INT AS line_count, count(*) OVER (PARTITION BY id) AS deliveries
FROM raw_carts
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
