SELECT * EXCLUDE (file_id, saved_at) FROM (
    SELECT 'raw_category' AS dataset, * FROM raw_category
    UNION ALL BY NAME SELECT 'raw_product' AS dataset, * FROM raw_product
    UNION ALL BY NAME SELECT 'raw_country' AS dataset, * FROM raw_country
)
