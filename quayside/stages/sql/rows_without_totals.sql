SELECT * EXCLUDE (file_id, saved_at) FROM raw_product WHERE period IS DISTINCT FROM '총계'
