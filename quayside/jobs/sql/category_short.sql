-- uses: distinct_concordance
SELECT cat1_name, cat2_name, cat3_name, cat4_name, cat5_name,
    string_agg(hs10_name, ', ' ORDER BY src_order) AS description
FROM (SELECT * FROM distinct_concordance QUALIFY row_number() OVER (PARTITION BY cat5_name ORDER BY src_order) <= 2)
WHERE list_count([cat1_name, cat2_name, cat3_name, cat4_name, cat5_name]) = 5
GROUP BY ALL
