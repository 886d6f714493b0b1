-- Each cart as one JSON document.
WITH lines AS (
    SELECT DISTINCT *,
        '{"id":' || coalesce(product_id::VARCHAR, 'null')
            || ',"quantity":' || coalesce(quantity::VARCHAR, 'null')
            || ',"price":' || coalesce(price::VARCHAR, 'null') || '}' AS line
    FROM carts_table
    WHERE cart_id IS NOT NULL
)
SELECT cart_id, count(*)::INT AS line_count,
    '{"id":' || cart_id
        || ',"userId":' || coalesce(max(user_id)::VARCHAR, 'null')
        || ',"total":' || coalesce(max(total_cart_value)::VARCHAR, 'null')
        || ',"products":['
        || string_agg(line ORDER BY product_id NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST)
        || ']}' AS cart_json
FROM lines
GROUP BY cart_id
