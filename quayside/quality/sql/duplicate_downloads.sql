-- uses: report_rows
WITH files AS (
    SELECT source, file_id, count(*) AS row_count, min((saved_at, src_order)) AS arrival,
        list((batch_id, cells) ORDER BY batch_id, cells) AS content
    FROM report_rows
    GROUP BY source, file_id
), statements AS (
    SELECT source, file_id, arrival, (batch_id, month, country, direction, leaf, product_code, product_name) AS subject,
        list_sort(list([ton, kusd, export_ton, import_ton, export_kusd, import_kusd, balance_kusd, export_cases,
            import_cases])) AS figures
    FROM report_rows JOIN files USING (source, file_id)
    WHERE kind = 'valid'
    GROUP BY ALL
), revising AS (
    SELECT DISTINCT source, file_id, true AS revises
    FROM statements
    QUALIFY figures IS DISTINCT FROM lag(figures, 1, figures) OVER (PARTITION BY source, subject ORDER BY arrival)
)
SELECT source, file_id, row_count, CASE WHEN revises IS NULL THEN
    nullif(first_value(file_id) OVER (PARTITION BY source, content ORDER BY arrival), file_id) END AS duplicate_of
FROM files LEFT JOIN revising USING (source, file_id)
