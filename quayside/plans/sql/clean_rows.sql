-- uses: report_rows
SELECT * FROM report_rows
WHERE kind = 'valid'
QUALIFY row_number() OVER (PARTITION BY source, cells ORDER BY src_order) = 1
