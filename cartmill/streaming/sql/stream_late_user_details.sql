-- Each cart record with its buyer's registry records of the next seven days.
SELECT c.seq AS cart_seq, u.seq AS user_seq, c.id AS cart_id, c.user_id, u.address.city,
    (epoch_us(u.fetched_at) - epoch_us(c.fetched_at)) // 1000000 AS wait_seconds
FROM raw_carts c JOIN raw_users u ON c.user_id = u.id
WHERE epoch_us(u.fetched_at) - epoch_us(c.fetched_at) BETWEEN 1 AND 7 * 86400000000
