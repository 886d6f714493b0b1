-- The records of the clean carts files that parse as declared.
WITH records AS (
    SELECT regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS written
    FROM clean_csv_lines
    WHERE starts_with(file_path, 'clean_data/carts/') AND line_no > 1
        AND regexp_full_match(line_text || ',', '(?:("(?:[^"]|"")*"|[^",\r\n]*),){6}')
),
fields AS (
    SELECT [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN written] AS f
    FROM records
),
typed AS (
    SELECT f,
        TRY_CAST(regexp_extract(f[1], '^-?[0-9]+(\.0)?$') AS BIGINT) AS cart_id,
        TRY_CAST(regexp_extract(f[2], '^-?[0-9]+(\.0)?$') AS BIGINT) AS user_id,
        TRY_CAST(regexp_extract(f[3], '^-?[0-9]+(\.0)?$') AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(f[4], '^-?[0-9]+(\.0)?$') AS INT) AS quantity,
        TRY_CAST(regexp_extract(f[5], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 2)) AS price,
        TRY_CAST(regexp_extract(f[6], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 2))
            AS total_cart_value
    FROM fields
)
SELECT * EXCLUDE (f)
FROM typed
WHERE (f[1] IS NULL OR cart_id IS NOT NULL)
    AND (f[2] IS NULL OR user_id IS NOT NULL)
    AND (f[3] IS NULL OR product_id IS NOT NULL)
    AND (f[4] IS NULL OR quantity IS NOT NULL)
    AND (f[5] IS NULL OR price IS NOT NULL)
    AND (f[6] IS NULL OR total_cart_value IS NOT NULL)
