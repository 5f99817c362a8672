-- uses: report_rows
SELECT DISTINCT month, product_code AS hs10, left(product_code, 6) AS hs6, product_name,
    export_ton, import_ton, export_kusd, import_kusd, balance_kusd, batch_id
FROM report_rows
WHERE source = 'raw_hs10' AND kind = 'valid' AND month IS NOT NULL
