-- The spellings of cities and categories that differ from a commoner one in case or padding only.
WITH spellings AS (
    SELECT 'city' AS column_name, city AS spelling, count(*) AS row_count
    FROM users_table GROUP BY city
    UNION ALL
    SELECT 'category', category, count(*) FROM products_table GROUP BY category
)
SELECT column_name, spelling, first(spelling) OVER same_name AS preferred, row_count
FROM spellings
WINDOW same_name AS (
    PARTITION BY column_name,
        lower(regexp_replace(spelling, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> preferred
