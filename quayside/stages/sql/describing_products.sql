-- uses: distinct_concordance
SELECT src_order, cat5_name, hs10, hs10_name
FROM distinct_concordance
QUALIFY row_number() OVER (PARTITION BY cat5_name ORDER BY src_order) <= 2
