-- uses: hs10_month_store_load, hs_bridge
SELECT cat1, cat2, cat3, cat4, cat5, hs2_name, hs4_name, hs6_name, hs10_name, hs10, history.hs6, month,
    export_ton, import_ton, export_kusd, import_kusd, balance_kusd,
    export_kusd / 1e3 AS export_musd, import_kusd / 1e3 AS import_musd,
    export_kusd / 1e5 AS export_100musd, import_kusd / 1e5 AS import_100musd,
    export_kusd / nullif(export_ton, 0) AS export_per_ton, import_kusd / nullif(import_ton, 0) AS import_per_ton
FROM hs10_month_store_load AS history JOIN hs_bridge USING (hs10)
