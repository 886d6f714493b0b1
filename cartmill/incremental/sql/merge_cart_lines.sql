-- carts_table with each delivered cart replaced by its newest record.
WITH newest AS (
    SELECT * FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1
)
SELECT cart_id, user_id, product_id, quantity, price, total_cart_value, 'kept' AS change
FROM carts_table ANTI JOIN newest ON cart_id = newest.id
UNION ALL
SELECT id, user_id, line.id, line.quantity, line.price, total,
    if(id IN (SELECT cart_id FROM carts_table), 'replaced', 'inserted')
FROM (SELECT id, user_id, total, unnest(products) AS line FROM newest)
