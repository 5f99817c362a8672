-- uses: report_rows
SELECT src_order, month, direction, leaf, (lag(ton) OVER seen)::DOUBLE AS old_ton, ton::DOUBLE AS new_ton,
    (lag(kusd) OVER seen)::DOUBLE AS old_kusd, kusd::DOUBLE AS new_kusd
FROM report_rows
WHERE source = 'raw_category' AND kind = 'valid' AND month IS NOT NULL AND direction IS NOT NULL
WINDOW seen AS (PARTITION BY month, direction, leaf ORDER BY saved_at, src_order)
QUALIFY row_number() OVER seen > 1 AND [ton, kusd] IS DISTINCT FROM lag([ton, kusd]) OVER seen
