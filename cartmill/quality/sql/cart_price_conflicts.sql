-- The products sold off their list price.
SELECT product_id, p.price AS list_price, count(*) AS priced_lines,
    count(*) FILTER (l.price <> p.price) AS differing_lines,
    count(DISTINCT l.price) AS distinct_prices,
    min(l.price) AS min_price, max(l.price) AS max_price,
    coalesce(sum(quantity * (l.price - p.price)::DECIMAL(20, 2)), 0)::DECIMAL(38, 2) AS revenue_gap
FROM (SELECT DISTINCT * FROM carts_table) l JOIN products_table p USING (product_id)
WHERE l.price IS NOT NULL AND p.price IS NOT NULL
GROUP BY product_id, p.price
HAVING differing_lines > 0
