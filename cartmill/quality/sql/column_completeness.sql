-- A profile of each column of the base tables.
WITH declared AS (
    SELECT 'users_table' AS table_name, column_name, column_type FROM (DESCRIBE users_table)
    UNION ALL
    SELECT 'products_table' AS table_name, column_name, column_type FROM (DESCRIBE products_table)
    UNION ALL
    SELECT 'carts_table' AS table_name, column_name, column_type FROM (DESCRIBE carts_table)
),
cells AS (
    SELECT 'users_table' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users_table)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products_table' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products_table)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'carts_table' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM carts_table)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
    count(cells.table_name) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, '[\s\v\x85\pZ]*')) AS blank_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value)::INT) FILTER (column_type = 'VARCHAR') AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
