-- The records of the clean users files that parse as declared.
WITH records AS (
    SELECT regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS written
    FROM clean_csv_lines
    WHERE starts_with(file_path, 'clean_data/users/') AND line_no > 1
        AND regexp_full_match(line_text || ',', '(?:("(?:[^"]|"")*"|[^",\r\n]*),){8}')
),
fields AS (
    SELECT [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN written] AS f
    FROM records
),
typed AS (
    SELECT f,
        TRY_CAST(regexp_extract(f[1], '^-?[0-9]+(\.0)?$') AS BIGINT) AS user_id,
        f[2] AS first_name,
        f[3] AS last_name,
        f[4] AS gender,
        TRY_CAST(regexp_extract(f[5], '^-?[0-9]+(\.0)?$') AS INT) AS age,
        f[6] AS street,
        f[7] AS city,
        f[8] AS postal_code
    FROM fields
)
SELECT * EXCLUDE (f)
FROM typed
WHERE (f[1] IS NULL OR user_id IS NOT NULL)
    AND (f[5] IS NULL OR age IS NOT NULL)
