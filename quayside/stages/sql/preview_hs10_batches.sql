-- uses: report_rows
SELECT month, product_code AS hs10, left(product_code, 6) AS hs6, product_name, COLUMNS('_(ton|kusd)$')::DOUBLE,
    batch_id
FROM report_rows
WHERE source = 'raw_hs10' AND kind = 'valid' AND month IS NOT NULL
