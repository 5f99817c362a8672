-- uses: yearly_partner_amounts
SELECT year, leaf, direction, (row_number() OVER (PARTITION BY year, leaf, direction ORDER BY kusd DESC,
    country))::INT AS position,
    country, kusd::DOUBLE AS kusd, kusd / sum(kusd) OVER (PARTITION BY year, leaf, direction) AS share
FROM yearly_partner_amounts
QUALIFY position <= 5
