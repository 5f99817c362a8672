WITH codes AS (
    SELECT DISTINCT cat1_name AS cat1, cat2_name AS cat2, cat3_name AS cat3, cat4_name AS cat4, cat5_name AS cat5,
        hs2_name, left(hs10, 2) AS hs2, hs4_name, left(hs10, 4) AS hs4, left(hs10, 6) AS hs6, hs10_name, hs10
    FROM concordance
)
SELECT cat1, cat2, cat3, cat4, cat5, hs2_name, hs2, hs4_name, hs4,
    coalesce(hs6_name, hs10_name) AS hs6_name, hs6, hs10_name, hs10,
    rank() OVER (ORDER BY hs2, cat1, cat2, cat3, cat4, cat5, hs4, hs6, hs10) AS position
FROM codes LEFT JOIN (SELECT DISTINCT hs6, hs6_name FROM hs6_names) USING (hs6)
