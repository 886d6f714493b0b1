-- The later activity of each week's first-time buyers.
WITH carts AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS pull_date
    FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
dated AS (
    SELECT user_id, total, date_trunc('week', pull_date)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM carts
    WHERE user_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_buyers, active_buyers / cohort_size AS retention,
    coalesce(sum(total), 0)::DECIMAL(38, 2) AS sales
FROM dated JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
