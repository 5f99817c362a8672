-- uses: yearly_partner_amounts
WITH RECURSIVE cells AS (
    SELECT year, country, leaf, kusd::DOUBLE AS kusd FROM yearly_partner_amounts WHERE direction = 'export'
), fitted AS (
    SELECT 0 AS step, year, country, leaf, country_target, leaf_target, kusd AS previous_kusd, kusd AS estimated_kusd
    FROM (SELECT * REPLACE (year + 1 AS year) FROM cells)
    JOIN (SELECT year, country, sum(kusd) AS country_target FROM cells GROUP BY ALL) USING (year, country)
    JOIN (SELECT year, leaf, sum(kusd) AS leaf_target FROM cells GROUP BY ALL) USING (year, leaf)
    UNION ALL
    SELECT step + 1, year, country, leaf, country_target, leaf_target, previous_kusd, estimated_kusd * CASE step % 2
        WHEN 0 THEN country_target / sum(estimated_kusd) OVER (PARTITION BY year, country)
        ELSE leaf_target / sum(estimated_kusd) OVER (PARTITION BY year, leaf) END
    FROM fitted
    WHERE step < 40
)
SELECT year, country, leaf, previous_kusd, estimated_kusd, coalesce(kusd, 0) AS actual_kusd
FROM fitted LEFT JOIN cells USING (year, country, leaf)
WHERE step = 40
