-- uses: clean_rows
SELECT '신성질별 ' || direction || '실적_2019' AS dataset, month, direction, label, ton::DOUBLE AS ton, kusd::DOUBLE AS kusd
FROM clean_rows
WHERE source = 'raw_category' AND month >= DATE '2019-01-01' AND direction IN ('수출', '수입')
