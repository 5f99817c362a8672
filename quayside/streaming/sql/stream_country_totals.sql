-- uses: clean_rows, home_paths
SELECT month, country, coalesce(cat1, 'unmapped') AS cat1, count(*) AS row_count,
    coalesce(sum(kusd) FILTER (direction = '수출'), 0)::DOUBLE AS export_kusd,
    coalesce(sum(kusd) FILTER (direction = '수입'), 0)::DOUBLE AS import_kusd
FROM clean_rows LEFT JOIN home_paths USING (leaf)
WHERE source = 'raw_country_category' AND month IS NOT NULL AND country IS NOT NULL AND direction IN ('수출', '수입')
GROUP BY 1, 2, 3
