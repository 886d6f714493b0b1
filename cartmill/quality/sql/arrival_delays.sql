-- How many records of each collection came each number of days late.
WITH records AS (
    SELECT 'users' AS collection, seq, fetched_at FROM raw_users
    UNION ALL SELECT 'products', seq, fetched_at FROM raw_products
    UNION ALL SELECT 'carts', seq, fetched_at FROM raw_carts
),
delays AS (
    SELECT collection, (max(day) OVER (PARTITION BY collection ORDER BY seq) - day)::INT
        AS days_late
    FROM (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS day FROM records)
)
SELECT collection, days_late, count(*) AS records,
    sum(count(*)) OVER (PARTITION BY collection ORDER BY days_late)
        / sum(count(*)) OVER (PARTITION BY collection) AS share_arrived
FROM delays
GROUP BY collection, days_late
