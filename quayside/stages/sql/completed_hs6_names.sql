-- uses: stored_hs6_names
SELECT * REPLACE (coalesce(hs6_name, hs10_name) AS hs6_name) FROM stored_hs6_names
