-- Each day's lines and revenue, and how many of the lines arrived late.
WITH records AS (
    SELECT *, max(pull_date) OVER (ORDER BY seq) > pull_date AS is_late
    FROM (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS pull_date FROM raw_carts)
)
SELECT pull_date, count(*) AS lines, count(*) FILTER (is_late) AS late_lines,
    bool_or(is_late) AS rewritten,
    coalesce(sum(line.quantity * line.price::DECIMAL(20, 2)), 0)::DECIMAL(38, 2) AS revenue
FROM (SELECT pull_date, is_late, unnest(products) AS line FROM records)
GROUP BY pull_date
