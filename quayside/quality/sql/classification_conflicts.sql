WITH in_use AS (
    SELECT left(hs10, 6) AS hs6, count(DISTINCT hs10) AS codes FROM concordance WHERE hs10 IS NOT NULL GROUP BY ALL
)
SELECT 'leaf_paths' AS kind, cat5_name AS subject, count(DISTINCT [cat1_name, cat2_name, cat3_name, cat4_name]) AS n
FROM concordance WHERE cat5_name IS NOT NULL GROUP BY cat5_name HAVING n > 1
UNION ALL
SELECT 'code_leaves', hs10, count(DISTINCT cat5_name) AS n FROM concordance WHERE hs10 IS NOT NULL
GROUP BY hs10 HAVING n > 1
UNION ALL
SELECT DISTINCT 'code_length', hs10, length(hs10) FROM concordance WHERE length(hs10) <> 10
UNION ALL
SELECT 'hs6_names', hs6, count(DISTINCT hs6_name) AS n FROM in_use JOIN hs6_names USING (hs6) GROUP BY hs6 HAVING n > 1
UNION ALL
SELECT 'hs6_unnamed', hs6, codes FROM in_use ANTI JOIN (FROM hs6_names WHERE hs6_name IS NOT NULL) USING (hs6)
UNION ALL
SELECT 'hs6_no_industry', hs6, codes FROM in_use ANTI JOIN (FROM industry_hs WHERE isc5 IS NOT NULL) ON hsc = hs6
