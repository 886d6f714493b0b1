-- The carts whose newest record differs from their first, and in what.
WITH records AS (
    SELECT id, seq, user_id, total, [(l.id, l.quantity, l.price) FOR l IN products] AS lines,
        count(*) OVER (PARTITION BY id) AS deliveries,
        row_number() OVER (PARTITION BY id ORDER BY seq) = 1 AS is_first,
        row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1 AS is_newest
    FROM raw_carts
)
SELECT id AS cart_id, f.deliveries, f.seq AS first_seq, n.seq AS newest_seq,
    concat_ws(',',
        if(f.user_id IS DISTINCT FROM n.user_id, 'user_id', NULL),
        if(f.total IS DISTINCT FROM n.total, 'total', NULL),
        if(f.lines IS DISTINCT FROM n.lines, 'products', NULL)
    ) AS changed,
    n.total::DECIMAL(38, 2) - f.total AS total_change
FROM records f JOIN records n USING (id)
WHERE f.is_first AND n.is_newest AND changed <> ''
