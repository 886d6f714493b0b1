-- The records of the clean products files that parse as declared.
WITH records AS (
    SELECT regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS written
    FROM clean_csv_lines
    WHERE starts_with(file_path, 'clean_data/products/') AND line_no > 1
        AND regexp_full_match(line_text || ',', '(?:("(?:[^"]|"")*"|[^",\r\n]*),){5}')
),
fields AS (
    SELECT [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN written] AS f
    FROM records
),
typed AS (
    SELECT f,
        TRY_CAST(regexp_extract(f[1], '^-?[0-9]+(\.0)?$') AS BIGINT) AS product_id,
        f[2] AS name,
        f[3] AS category,
        f[4] AS brand,
        TRY_CAST(regexp_extract(f[5], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 2)) AS price
    FROM fields
)
SELECT * EXCLUDE (f)
FROM typed
WHERE (f[1] IS NULL OR product_id IS NOT NULL)
    AND (f[5] IS NULL OR price IS NOT NULL)
