-- Buyers, carts and spend by age band and gender, with all subtotals.
WITH carts AS (
    SELECT cart_id, max(user_id) AS user_id, max(total_cart_value) AS value, sum(quantity) AS items
    FROM (SELECT DISTINCT * FROM carts_table WHERE cart_id IS NOT NULL)
    GROUP BY cart_id
),
described AS (
    SELECT user_id, value, coalesce(lower(gender), 'unknown') AS gender,
        if(age BETWEEN 1 AND 120, (age // 10 * 10)::VARCHAR, 'unknown') AS age_band
    FROM carts LEFT JOIN users_table USING (user_id)
    WHERE user_id IS NOT NULL
)
SELECT age_band, gender, count(DISTINCT user_id) AS buyers, count(*) AS carts,
    coalesce(sum(value), 0)::DECIMAL(38, 2) AS total_spend
FROM described
GROUP BY CUBE (age_band, gender)
