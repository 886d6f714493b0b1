-- products_table with the newest priced catalogue records merged in.
WITH target AS (
    SELECT product_id, name, category, brand, price FROM products_table WHERE product_id IS NOT NULL
),
newest AS (
    SELECT id AS product_id, title AS name, category, brand, price
    FROM raw_products
    WHERE id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1
),
merged AS (
    SELECT * FROM newest WHERE price > 50
    UNION ALL
    SELECT * FROM target ANTI JOIN newest USING (product_id)
)
SELECT *,
    CASE
        WHEN product_id NOT IN (SELECT product_id FROM target) THEN 'inserted'
        WHEN product_id IN (SELECT product_id FROM (FROM merged EXCEPT FROM target)) THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM merged
