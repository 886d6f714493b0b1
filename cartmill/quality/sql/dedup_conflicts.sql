-- The records that differ from the first of their id, and in which fields.
WITH users AS (
    SELECT seq, fetched_at, id AS user_id, first_name, last_name, gender, age,
        address.address AS street, address.city, address.postal_code
    FROM raw_users
),
compared AS (
    SELECT 'users' AS collection, seq, user_id AS id, first(seq) OVER same_id AS kept_seq,
        concat_ws(',',
            if(first_name IS DISTINCT FROM first(first_name) OVER same_id, 'first_name', NULL),
            if(last_name IS DISTINCT FROM first(last_name) OVER same_id, 'last_name', NULL),
            if(gender IS DISTINCT FROM first(gender) OVER same_id, 'gender', NULL),
            if(age IS DISTINCT FROM first(age) OVER same_id, 'age', NULL),
            if(street IS DISTINCT FROM first(street) OVER same_id, 'street', NULL),
            if(city IS DISTINCT FROM first(city) OVER same_id, 'city', NULL),
            if(postal_code IS DISTINCT FROM first(postal_code) OVER same_id, 'postal_code', NULL)
        ) AS changed
    FROM users
    WINDOW same_id AS (PARTITION BY user_id ORDER BY seq)
    UNION ALL
    SELECT 'products' AS collection, seq, id, first(seq) OVER same_product AS kept_seq,
        concat_ws(',',
            if(title IS DISTINCT FROM first(title) OVER same_product, 'title', NULL),
            if(category IS DISTINCT FROM first(category) OVER same_product, 'category', NULL),
            if(brand IS DISTINCT FROM first(brand) OVER same_product, 'brand', NULL),
            if(price IS DISTINCT FROM first(price) OVER same_product, 'price', NULL)
        ) AS changed
    FROM raw_products
    WHERE price > 50
    WINDOW same_product AS (PARTITION BY id ORDER BY seq)
)
SELECT * FROM compared WHERE changed <> ''
