-- The pairs of products in three baskets or more, by brute force.
WITH members AS (
    SELECT DISTINCT cart_id, product_id
    FROM carts_table
    WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS carts FROM members
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
        a.carts AS carts_a, b.carts AS carts_b
    FROM counted a JOIN counted b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING together >= 3
)
SELECT *, together / carts_a AS confidence_ab, together / carts_b AS confidence_ba,
    together * (SELECT count(DISTINCT cart_id) FROM members) / (carts_a * carts_b) AS lift
FROM pairs
