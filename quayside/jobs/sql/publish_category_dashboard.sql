-- uses: flows_by_category
SELECT month, cat1, cat2, cat3, cat4, cat5, description,
    export_ton, import_ton, import_kusd, export_kusd, balance_kusd, volume_kusd
FROM flows_by_category
