-- uses: clean_rows
SELECT month, product_code, product_name, COLUMNS('port_(ton|kusd)$')::DOUBLE,
    export_kusd / 1e3 AS export_musd, export_kusd / 1e5 AS export_100musd,
    import_kusd / 1e3 AS import_musd, import_kusd / 1e5 AS import_100musd,
    (export_kusd + import_kusd)::DOUBLE AS volume_kusd,
    (export_kusd + import_kusd) / 1e3 AS volume_musd, (export_kusd + import_kusd) / 1e5 AS volume_100musd,
    (export_kusd - import_kusd)::DOUBLE AS balance_kusd,
    (export_kusd - import_kusd) / 1e3 AS balance_musd, (export_kusd - import_kusd) / 1e5 AS balance_100musd,
    export_kusd / nullif(export_ton, 0) AS export_per_ton, import_kusd / nullif(import_ton, 0) AS import_per_ton
FROM clean_rows
WHERE source = 'raw_product'
