-- Each buyer's totals over the newest record of each cart.
WITH newest AS (
    SELECT * FROM raw_carts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1
)
SELECT user_id, count(*) AS carts, coalesce(sum(total), 0)::DECIMAL(38, 2) AS total_spend,
    coalesce(sum(list_sum([line.quantity FOR line IN products])), 0)::BIGINT AS total_items
FROM newest
WHERE user_id IS NOT NULL
GROUP BY user_id
