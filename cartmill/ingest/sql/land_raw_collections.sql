-- What becomes of each response, and under which key it lands.
WITH judged AS (
    SELECT response_id, body, string_split(url, '/')[-1] AS collection,
        CASE
            WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN json_valid(body) THEN 'landed'
            ELSE 'bad_json'
        END AS outcome
    FROM api_responses
),
opened AS (
    SELECT *, json_extract(if(outcome = 'landed', body, NULL), '/' || collection) AS content
    FROM judged
)
SELECT response_id, collection, outcome,
    if(outcome = 'landed', 'raw/' || collection || '.json', NULL) AS raw_key,
    if(json_type(content) = 'ARRAY', json_array_length(content), NULL)::INT AS record_count
FROM opened
