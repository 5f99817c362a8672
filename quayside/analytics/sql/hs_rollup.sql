-- uses: code_flows
SELECT month, level, CASE level WHEN 0 THEN 'ALL' ELSE left(hs10, level) END AS code, count(DISTINCT hs10) AS codes,
    sum(COLUMNS('_(ton|kusd)$'))::DOUBLE,
    sum(export_kusd + import_kusd)::DOUBLE AS volume_kusd, sum(export_kusd - import_kusd)::DOUBLE AS balance_kusd,
    sum(export_kusd) / nullif(sum(export_ton), 0) AS export_per_ton,
    sum(import_kusd) / nullif(sum(import_ton), 0) AS import_per_ton
FROM (SELECT *, unnest([0, 2, 4, 6]) AS level FROM code_flows)
GROUP BY ALL
