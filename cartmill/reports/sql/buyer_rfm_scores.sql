-- Each buyer's scores for recency, frequency and spend.
WITH first_records AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS pull_date
    FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
buyers AS (
    SELECT user_id, (max(max(pull_date)) OVER () - max(pull_date))::INT AS recency_days,
        count(*) AS carts, coalesce(sum(total), 0)::DECIMAL(38, 2) AS spend
    FROM first_records
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY carts) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
