-- users_table as it comes back from CSV, where empty text is null.
SELECT user_id,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(gender, '') AS gender,
    age,
    nullif(street, '') AS street,
    nullif(city, '') AS city,
    nullif(postal_code, '') AS postal_code
FROM users_table
