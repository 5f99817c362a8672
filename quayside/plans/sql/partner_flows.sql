-- uses: label_flows
SELECT month, country, leaf, sum(export_kusd) AS export_kusd, sum(import_kusd) AS import_kusd
FROM label_flows
WHERE source = 'raw_country_category' AND directed
GROUP BY ALL
