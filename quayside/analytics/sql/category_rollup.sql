-- uses: leaf_flows, home_paths
WITH nodes AS (
    SELECT month, level::INT AS level, [cat1, cat2, cat3, cat4, cat5][:level] AS path,
        sum(export_ton) AS xt, sum(import_ton) AS mt, sum(export_kusd) AS x, sum(import_kusd) AS m
    FROM (SELECT *, unnest(range(6)) AS level FROM leaf_flows JOIN home_paths USING (leaf))
    GROUP BY ALL
)
SELECT month, level, path[1] AS cat1, path[2] AS cat2, path[3] AS cat3, path[4] AS cat4, path[5] AS cat5,
    xt::DOUBLE AS export_ton, mt::DOUBLE AS import_ton, x::DOUBLE AS export_kusd, m::DOUBLE AS import_kusd,
    (x - m)::DOUBLE AS balance_kusd, x / nullif(xt, 0) AS export_per_ton, m / nullif(mt, 0) AS import_per_ton,
    CASE WHEN level > 0 THEN x / nullif(sum(x) OVER (PARTITION BY month, level, path[:-2]), 0) END AS export_share
FROM nodes
