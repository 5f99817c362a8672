-- uses: partner_flows
WITH members AS (
    SELECT month, 'country' AS dimension, country AS member, sum(export_kusd) AS kusd FROM partner_flows GROUP BY ALL
    UNION ALL
    SELECT month, 'leaf', leaf, sum(export_kusd) FROM partner_flows GROUP BY ALL
), earlier AS (
    SELECT (month + INTERVAL 1 YEAR)::DATE AS month, dimension, member, kusd AS was FROM members
)
SELECT month, dimension, member, coalesce(kusd, 0)::DOUBLE AS export_kusd, coalesce(was, 0)::DOUBLE AS previous_kusd,
    (coalesce(kusd, 0) - coalesce(was, 0))::DOUBLE AS change_kusd, change_kusd / nullif(base, 0) AS contribution
FROM members FULL JOIN earlier USING (month, dimension, member)
JOIN (SELECT month, sum(was) AS base FROM earlier WHERE dimension = 'leaf' GROUP BY month) USING (month)
WHERE month IN (SELECT month FROM partner_flows)
