-- uses: unit_values
WITH centred AS (
    SELECT hs10, ln(per_ton) - avg(ln(per_ton)) OVER (PARTITION BY hs10) AS x,
        ln(ton) - avg(ln(ton)) OVER (PARTITION BY hs10) AS y
    FROM unit_values
    WHERE direction = 'import'
)
SELECT left(hs10, 4) AS hs4, count(*) AS observations, count(DISTINCT hs10) AS codes,
    CASE WHEN least(sum(x * x), sum(y * y)) >= 1e-9 THEN sum(x * y) / sum(x * x) END AS elasticity,
    elasticity * sum(x * y) / sum(y * y) AS r_squared
FROM centred
GROUP BY hs4
HAVING count(*) >= 24
