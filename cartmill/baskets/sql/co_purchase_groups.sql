-- The groups of products that strong co-purchase connects, by brute force.
WITH RECURSIVE members AS (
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
),
links AS (
    SELECT unnest([product_a, product_b]) AS product_a, unnest([product_b, product_a]) AS product_b
    FROM pairs
    WHERE together * 20 >= carts_a + carts_b - together
),
reach AS (
    SELECT product_id, product_id AS other FROM members
    UNION
    SELECT product_b, other FROM reach JOIN links ON product_a = product_id WHERE other < product_b
)
SELECT product_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size,
    (SELECT count(*) FROM links WHERE product_a = product_id) AS links
FROM reach
GROUP BY product_id
