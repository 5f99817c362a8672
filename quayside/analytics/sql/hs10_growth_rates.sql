-- uses: code_flows
SELECT f.month, f.hs10, f.export_kusd::DOUBLE AS export_kusd, f.import_kusd::DOUBLE AS import_kusd,
    f.export_kusd / nullif(m.export_kusd, 0) - 1 AS export_mom,
        f.import_kusd / nullif(m.import_kusd, 0) - 1 AS import_mom,
    f.export_kusd / nullif(y.export_kusd, 0) - 1 AS export_yoy,
        f.import_kusd / nullif(y.import_kusd, 0) - 1 AS import_yoy
FROM code_flows AS f
LEFT JOIN code_flows AS m ON m.hs10 = f.hs10 AND m.month = f.month - INTERVAL 1 MONTH
LEFT JOIN code_flows AS y ON y.hs10 = f.hs10 AND y.month = f.month - INTERVAL 1 YEAR
