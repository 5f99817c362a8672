-- uses: partner_flows
WITH leaves AS (
    SELECT country, leaf, sum(export_kusd) AS kusd, sum(sum(export_kusd)) OVER (PARTITION BY country) AS whole
    FROM partner_flows
    WHERE export_kusd > 0
    GROUP BY country, leaf
)
SELECT country, leaf, kusd::DOUBLE AS estimated_kusd, whole::DOUBLE AS country_kusd FROM leaves
WHERE 100 * kusd >= whole
