-- Each calendar day's sales, with seven-day and season-to-date sums.
WITH carts AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS pull_date
    FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
calendar AS (
    SELECT unnest(generate_series(min(pull_date), max(pull_date), INTERVAL 1 DAY))::DATE
        AS pull_date
    FROM carts
),
days AS (
    SELECT pull_date, count(id) AS carts, count(DISTINCT user_id) AS buyers,
        coalesce(sum(total), 0)::DECIMAL(38, 2) AS sales
    FROM calendar LEFT JOIN carts USING (pull_date)
    GROUP BY pull_date
)
SELECT *, sum(sales) OVER (ORDER BY pull_date ROWS 6 PRECEDING) AS sales_7_days,
    sum(sales) OVER (ORDER BY pull_date) AS season_to_date
FROM days
