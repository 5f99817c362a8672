-- uses: yearly_partner_amounts
SELECT year, country, leaf, kusd::DOUBLE AS import_kusd,
    kusd / sum(kusd) OVER (PARTITION BY year, country) AS country_share,
    sum(kusd) OVER (PARTITION BY year, leaf) / sum(kusd) OVER (PARTITION BY year) AS overall_share,
    country_share / overall_share AS rca
FROM yearly_partner_amounts
WHERE direction = 'import'
