-- uses: report_rows
SELECT src_order, period, month FROM report_rows WHERE source = 'raw_hs10'
