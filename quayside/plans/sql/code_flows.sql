-- uses: stored_rows
SELECT month, hs10,
    sum(coalesce(export_ton, 0)) AS export_ton, sum(coalesce(import_ton, 0)) AS import_ton,
    sum(coalesce(export_kusd, 0)) AS export_kusd, sum(coalesce(import_kusd, 0)) AS import_kusd
FROM stored_rows
WHERE hs10 IS NOT NULL
GROUP BY ALL
