-- uses: clean_rows
SELECT source, month, country, label, leaf,
    bool_or(direction IN ('수출', '수입')) AS directed,
    coalesce(sum(ton) FILTER (direction = '수출'), 0) AS export_ton,
    coalesce(sum(ton) FILTER (direction = '수입'), 0) AS import_ton,
    coalesce(sum(kusd) FILTER (direction = '수출'), 0) AS export_kusd,
    coalesce(sum(kusd) FILTER (direction = '수입'), 0) AS import_kusd
FROM clean_rows
WHERE month IS NOT NULL AND direction IS NOT NULL AND (source = 'raw_category' OR country IS NOT NULL)
GROUP BY source, month, country, label, leaf
