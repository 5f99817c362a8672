-- uses: code_flows
SELECT year(month)::INT AS year, left(hs10, 6) AS hs6, count(DISTINCT month) AS months,
    sum(COLUMNS('_(ton|kusd)$'))::DOUBLE
FROM code_flows
GROUP BY ALL
