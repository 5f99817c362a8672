WITH RECURSIVE links AS (
    SELECT DISTINCT cat5_name AS leaf, left(hs10, 6) AS hs6 FROM concordance WHERE hs10 IS NOT NULL
        AND cat5_name IS NOT NULL
), reached (hs6, other) AS (
    SELECT hs6, hs6 FROM links
    UNION
    SELECT far.hs6, reached.other
    FROM reached JOIN links AS near USING (hs6) JOIN links AS far ON far.leaf = near.leaf
    WHERE reached.other < far.hs6
), members AS (
    SELECT 'hs6' AS kind, hs6 AS member, min(other) AS group_hs6 FROM reached GROUP BY hs6
    UNION ALL
    SELECT 'leaf', leaf, min(other) FROM links JOIN reached USING (hs6) GROUP BY leaf
)
SELECT *, count(*) FILTER (kind = 'leaf') OVER (PARTITION BY group_hs6) AS group_leaves,
    count(*) FILTER (kind = 'hs6') OVER (PARTITION BY group_hs6) AS group_codes
FROM members
