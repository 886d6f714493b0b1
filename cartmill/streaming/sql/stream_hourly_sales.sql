-- Each UTC hour's totals over the first record of each cart in it.
WITH records AS (
    SELECT *, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start
    FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hour_start, id ORDER BY seq) = 1
)
SELECT hour_start, count(*) AS carts, coalesce(sum(len(products)), 0)::BIGINT AS lines,
    coalesce(sum(total), 0)::DECIMAL(38, 2) AS sales
FROM records
GROUP BY hour_start
