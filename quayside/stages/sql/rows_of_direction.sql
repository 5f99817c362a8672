SELECT * EXCLUDE (file_id, saved_at) FROM raw_category WHERE direction = '수출'
