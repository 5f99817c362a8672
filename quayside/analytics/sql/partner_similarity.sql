-- uses: yearly_partner_amounts
WITH baskets AS (
    SELECT year, country, leaf, kusd / sum(kusd) OVER (PARTITION BY year, country) AS share
    FROM yearly_partner_amounts
    WHERE direction = 'export'
)
SELECT year, a.country AS country_a, b.country AS country_b, count(*) AS shared_leaves,
    sum(least(a.share, b.share)) AS similarity
FROM baskets AS a JOIN baskets AS b USING (year, leaf)
WHERE a.country < b.country
GROUP BY ALL
