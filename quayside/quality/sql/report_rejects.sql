-- uses: report_rows
WITH checks AS (
    SELECT source, src_order, file_id,
        unnest(['period', 'weight', 'amount', 'export_weight', 'import_weight', 'export_amount', 'import_amount',
            'balance', 'export_count', 'import_count']) AS column_name,
        unnest([period, weight, amount, export_weight, import_weight, export_amount, import_amount,
            balance, export_count, import_count]) AS raw_value,
        unnest([year(month), ton, kusd, export_ton, import_ton, export_kusd, import_kusd,
            balance_kusd, export_cases, import_cases]) AS parsed
    FROM report_rows
    WHERE kind = 'malformed'
)
SELECT * EXCLUDE (parsed) FROM checks
WHERE parsed IS NULL AND raw_value IS NOT NULL AND (column_name = 'period' OR trim(raw_value, ', ') <> '')
