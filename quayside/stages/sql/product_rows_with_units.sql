-- uses: report_rows
SELECT src_order, period, product_code, product_name, COLUMNS('_(ton|kusd)$')::DOUBLE
FROM report_rows
WHERE source = 'raw_product' AND kind <> 'total'
