-- uses: distinct_concordance
WITH marked AS (
    SELECT *, [cat1_name, cat2_name, cat3_name, cat4_name, cat5_name] AS path,
        row_number() OVER (PARTITION BY path, hs10_name ORDER BY src_order) = 1 AS new_name,
        row_number() OVER (PARTITION BY path, left(hs10, 6) ORDER BY src_order) = 1 AS new_hs6
    FROM distinct_concordance
), lists AS (
    SELECT cat5_name,
        replace(string_agg(hs10_name, ', ' ORDER BY src_order) FILTER (new_name), ' 기타,', '') || ' 등' AS examples,
        string_agg(left(hs10, 6), ', ' ORDER BY src_order) FILTER (new_hs6) AS hs6_list,
        string_agg(hs10_name || '(' || hs10 || ')', ', ' ORDER BY src_order) AS examples_full
    FROM marked
    GROUP BY cat5_name
)
SELECT * FROM (SELECT DISTINCT cat1_name, cat2_name, cat3_name, cat4_name, cat5_name FROM concordance)
JOIN lists USING (cat5_name)
