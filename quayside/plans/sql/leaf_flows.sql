-- uses: label_flows
SELECT month, leaf, sum(export_ton) AS export_ton, sum(import_ton) AS import_ton,
    sum(export_kusd) AS export_kusd, sum(import_kusd) AS import_kusd
FROM label_flows
WHERE source = 'raw_category' AND directed
GROUP BY ALL
