-- uses: report_rows
SELECT month, country, direction, leaf, ton::DOUBLE AS ton, kusd::DOUBLE AS kusd, src_order
FROM report_rows
WHERE source = 'raw_country_category' AND kind = 'valid'
    AND month IS NOT NULL AND country IS NOT NULL AND direction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month, country, direction, leaf ORDER BY saved_at DESC, src_order DESC) = 1
