-- Pulls, failures and recoveries per collection and UTC day.
WITH judged AS (
    SELECT url, fetched_at, status_code IS DISTINCT FROM 200 AS has_failed,
        EXISTS (
            SELECT 1 FROM api_responses retry
            WHERE retry.url = pull.url AND retry.status_code = 200
                AND epoch_us(retry.fetched_at) - epoch_us(pull.fetched_at)
                    BETWEEN 5000000 AND 60000000
        ) AS is_retried
    FROM api_responses pull
)
SELECT string_split(url, '/')[-1] AS collection,
    make_timestamp(epoch_us(fetched_at))::DATE AS pull_date,
    count(*) AS pulls,
    count(*) FILTER (has_failed) AS failed,
    count(*) FILTER (has_failed AND is_retried) AS recovered,
    failed = recovered AS healthy
FROM judged
GROUP BY collection, pull_date
