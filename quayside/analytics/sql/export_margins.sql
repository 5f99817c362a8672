-- uses: yearly_partner_amounts
WITH active AS (SELECT year, country, leaf, kusd FROM yearly_partner_amounts WHERE direction = 'export')
SELECT year, country, count(*) FILTER (was IS NULL) AS new_leaves, count(*) FILTER (kusd IS NULL) AS lost_leaves,
    count(kusd - was) AS continuing_leaves,
    coalesce(sum(kusd) FILTER (was IS NULL), 0)::DOUBLE AS new_kusd,
    coalesce(sum(was) FILTER (kusd IS NULL), 0)::DOUBLE AS lost_kusd,
    coalesce(sum(kusd - was), 0)::DOUBLE AS continuing_change_kusd
FROM active FULL JOIN (SELECT year + 1 AS year, country, leaf, kusd AS was FROM active) USING (year, country, leaf)
WHERE year IN (SELECT year(month) FROM partner_flows) AND year - 1 IN (SELECT year(month) FROM partner_flows)
GROUP BY year, country
