-- uses: report_rows
SELECT src_order, label, leaf FROM report_rows WHERE source = 'raw_category' AND label LIKE '(%)'
