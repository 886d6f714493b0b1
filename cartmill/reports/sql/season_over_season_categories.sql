-- Each category's lines and revenue last season and this one.
WITH carts AS (
    SELECT * FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
lines AS (
    SELECT false AS is_new, product_id, quantity * price::DECIMAL(20, 2) AS amount
    FROM (SELECT DISTINCT * FROM carts_table)
    UNION ALL
    SELECT true, line.id, line.quantity * line.price::DECIMAL(20, 2)
    FROM (SELECT unnest(products) AS line FROM carts ANTI JOIN carts_table ON id = cart_id)
),
listed AS (
    SELECT id AS product_id, arg_min(category, seq) AS category
    FROM raw_products
    WHERE category IS NOT NULL
    GROUP BY id
)
SELECT coalesce(listed.category, stored.category) AS category,
    count(*) FILTER (NOT is_new) AS lines_before,
    count(*) FILTER (is_new) AS lines_now,
    coalesce(sum(amount) FILTER (NOT is_new), 0)::DECIMAL(38, 2) AS revenue_before,
    coalesce(sum(amount) FILTER (is_new), 0)::DECIMAL(38, 2) AS revenue_now,
    if(revenue_before > 0, (revenue_now - revenue_before)::DOUBLE / revenue_before::DOUBLE, NULL)
        AS growth
FROM lines LEFT JOIN listed USING (product_id) LEFT JOIN products_table stored USING (product_id)
GROUP BY 1
