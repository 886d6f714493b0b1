-- The row count and sum of money of each table that is derived from the base tables.
WITH transactions AS (
    SELECT user_id, cart_id, first_name, last_name, gender, age, street, city, postal_code,
        product_id, quantity, price, total_cart_value
    FROM carts_table JOIN users_table USING (user_id)
    WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
        AND coalesce(length(gender), 0) <= 50 AND coalesce(length(postal_code), 0) <= 20
        AND greatest(length(first_name), length(last_name), length(street), length(city), 0) <= 255
    QUALIFY count(*) OVER (PARTITION BY user_id, cart_id, product_id) = 1
),
enriched AS (
    SELECT cart_id, user_id, product_id, quantity, coalesce(l.price, p.price) AS price,
        total_cart_value, name AS product_name, category, brand
    FROM carts_table l LEFT JOIN products_table p USING (product_id)
    WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
        AND greatest(length(name), length(category), length(brand), 0) <= 255
    QUALIFY count(*) OVER (PARTITION BY cart_id, product_id) = 1
),
details AS (
    SELECT cart_id, user_id, product_id, quantity, price, total_cart_value
    FROM transactions
    QUALIFY count(*) OVER (PARTITION BY cart_id, product_id) = 1
),
user_tallies AS (
    SELECT user_id, first_name, age, city, sum(quantity)::BIGINT AS total_items,
        (sum(total_cart_value) * 1000)::HUGEINT AS mills, nullif(count(total_cart_value), 0) AS n
    FROM transactions
    GROUP BY ALL
),
category_tallies AS (
    SELECT category, count(*) AS lines, sum(quantity)::BIGINT AS total_items_sold,
        (sum(total_cart_value) * 100)::HUGEINT AS cents, nullif(count(total_cart_value), 0) AS n
    FROM carts_table JOIN products_table USING (product_id)
    WHERE length(category) <= 255
    GROUP BY category
),
user_figures AS (
    SELECT user_id, first_name,
        (sign(mills) * (((2 * abs(mills) + n) // (2 * n) + 5) // 10))::BIGINT * 0.01
            AS total_spend,
        total_items, age, city
    FROM user_tallies
),
category_figures AS (
    SELECT category,
        ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(10, 2)
            AS total_sales,
        total_items_sold
    FROM category_tallies
)
SELECT table_name, row_count, coalesce(money, 0)::DECIMAL(38, 2) AS money_sum
FROM (
    SELECT 'user_transactions', count(*), sum(price) FROM transactions
    UNION ALL SELECT 'enriched_transactions', count(*), sum(price) FROM enriched
    UNION ALL SELECT 'user_summaries', count(*), sum(total_spend) FROM user_figures
    UNION ALL SELECT 'category_sales_summary', count(*), sum(total_sales) FROM category_figures
    UNION ALL SELECT 'cart_details', count(*), sum(price) FROM details
) totals (table_name, row_count, money)
