SELECT * EXCLUDE (src_order, file_id, saved_at), min(src_order) AS src_order FROM raw_country_category GROUP BY ALL
