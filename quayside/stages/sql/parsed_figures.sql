-- uses: report_rows
SELECT src_order, weight, amount, ton::DOUBLE AS ton, kusd::DOUBLE AS kusd FROM report_rows
WHERE source = 'raw_country_category'
