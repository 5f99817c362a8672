-- uses: hs_bridge
SELECT level, code, min(name) AS name, parent_code, count(DISTINCT name) AS name_count,
    count(DISTINCT hs10) AS hs10_count
FROM (
    SELECT hs10, unnest([2, 4, 6, 10]) AS level, unnest([hs2, hs4, hs6, hs10]) AS code,
        unnest([hs2_name, hs4_name, hs6_name, hs10_name]) AS name, unnest([NULL, hs2, hs4, hs6]) AS parent_code
    FROM hs_bridge
    WHERE length(hs10) = 10
)
GROUP BY level, code, parent_code
