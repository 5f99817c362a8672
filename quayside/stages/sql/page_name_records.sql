-- uses: page_records
SELECT * EXCLUDE (saved_at) FROM page_records
