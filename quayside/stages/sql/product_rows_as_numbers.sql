-- uses: report_rows
SELECT src_order, period, product_code, product_name,
    export_ton::DOUBLE AS export_weight, import_ton::DOUBLE AS import_weight,
    export_kusd::DOUBLE AS export_amount, import_kusd::DOUBLE AS import_amount, balance_kusd::DOUBLE AS balance
FROM report_rows
WHERE source = 'raw_product' AND kind <> 'total'
