SELECT * EXCLUDE (file_id, saved_at) FROM (
    FROM raw_category UNION ALL BY NAME FROM raw_country_category UNION ALL BY NAME FROM raw_product
    UNION ALL BY NAME FROM raw_country UNION ALL BY NAME FROM raw_hs10
)
