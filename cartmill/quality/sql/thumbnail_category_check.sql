-- Lines and products by the catalogue's category and the image URL's.
WITH catalogue AS (
    SELECT id, category AS catalogue_category
    FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
shown AS (
    SELECT id,
        regexp_replace(string_split(thumbnail, '/')[6], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            AS url_category
    FROM (SELECT unnest(products, recursive := true) FROM raw_carts)
)
SELECT catalogue_category, url_category, count(*) AS lines, count(DISTINCT id) AS products,
    coalesce(catalogue_category = url_category, false) AS agrees
FROM shown JOIN catalogue USING (id)
GROUP BY catalogue_category, url_category
