-- uses: code_flows
WITH yearly AS (
    SELECT year(month)::INT AS year, hs10, greatest(sum(export_kusd), 0) AS x, greatest(sum(import_kusd), 0) AS m
    FROM code_flows GROUP BY ALL
)
SELECT year, left(hs10, 4) AS hs4, sum(x + m)::DOUBLE AS volume_kusd, sum(x + m - abs(x - m))::DOUBLE AS two_way_kusd,
    count(*) FILTER (x > 0 AND m > 0) AS two_way_codes, two_way_kusd / volume_kusd AS two_way_index
FROM yearly
GROUP BY year, hs4
HAVING sum(x + m) > 0
