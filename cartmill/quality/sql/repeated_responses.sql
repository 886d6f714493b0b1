-- The successful responses whose body an earlier one had already brought from the same URL.
SELECT response_id, string_split(url, '/')[-1] AS collection,
    min(response_id) OVER (PARTITION BY url, body) AS first_response_id
FROM api_responses
WHERE status_code = 200 AND body IS NOT NULL
QUALIFY response_id > first_response_id
