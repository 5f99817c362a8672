-- uses: code_flows
WITH yearly AS (
    SELECT year(month)::INT AS year, hs10, sum(export_kusd) AS kusd FROM code_flows GROUP BY ALL HAVING kusd > 0
)
SELECT year, hs10, kusd::DOUBLE AS export_kusd, row_number() OVER ranked AS position,
    kusd / sum(kusd) OVER whole AS share, sum(kusd) OVER ranked / sum(kusd) OVER whole AS cumulative_share,
    5 * (sum(kusd) OVER ranked - kusd) < 4 * sum(kusd) OVER whole AS core
FROM yearly
WINDOW whole AS (PARTITION BY year), ranked AS (PARTITION BY year ORDER BY kusd DESC, hs10)
