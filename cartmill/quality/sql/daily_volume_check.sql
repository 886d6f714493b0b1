-- Each collection's records per day, against the same weekday of the four weeks before.
WITH records AS (
    SELECT 'users' AS collection, fetched_at FROM raw_users
    UNION ALL SELECT 'products', fetched_at FROM raw_products
    UNION ALL SELECT 'carts', fetched_at FROM raw_carts
),
busy_days AS (
    SELECT collection, make_timestamp(epoch_us(fetched_at))::DATE AS pull_date, count(*) AS n
    FROM records
    GROUP BY ALL
),
calendar AS (
    SELECT collection, min(pull_date) AS first_day,
        unnest(
            generate_series(min(pull_date), (SELECT max(pull_date) FROM busy_days), INTERVAL 1 DAY)
        )::DATE AS pull_date
    FROM busy_days
    GROUP BY collection
)
SELECT collection, pull_date, coalesce(n, 0) AS records,
    median(if(pull_date > first_day, coalesce(n, 0), NULL)) OVER weeks_before AS expected,
    coalesce(abs(records - expected) > greatest(expected / 4, 4 * sqrt(expected + 1)), false)
        AS is_unusual
FROM calendar LEFT JOIN busy_days USING (collection, pull_date)
WINDOW weeks_before AS (
    PARTITION BY collection, weekday(pull_date)
    ORDER BY pull_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
)
