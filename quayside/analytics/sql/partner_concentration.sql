-- uses: yearly_partner_amounts
WITH ranked AS (
    SELECT *, row_number() OVER largest AS position, sum(kusd) OVER largest AS held,
        sum(kusd) OVER (PARTITION BY year, leaf, direction) AS whole
    FROM yearly_partner_amounts
    WINDOW largest AS (PARTITION BY year, leaf, direction ORDER BY kusd DESC, country)
)
SELECT year, leaf, direction, count(*) AS partners, whole::DOUBLE AS kusd, sum(pow(ranked.kusd / whole, 2)) AS hhi,
    max(ranked.kusd) / whole AS top_share, min(position) FILTER (10 * held >= 9 * whole) AS partners_for_90
FROM ranked
GROUP BY year, leaf, direction, whole
