-- uses: report_rows
WITH marked AS (
    SELECT *, coalesce(kusd, export_kusd) AS figure,
        row_number() OVER (PARTITION BY source, cells ORDER BY src_order) = 1 AS first_in_table,
        row_number() OVER (PARTITION BY source, file_id, cells ORDER BY src_order) = 1 AS first_in_file
    FROM report_rows
), files AS (
    SELECT source, file_id, count(*) AS rows_read,
        count(*) FILTER (kind = 'total') AS total_rows,
        count(*) FILTER (kind = 'subtotal') AS subtotal_rows,
        count(*) FILTER (kind = 'malformed') AS malformed_rows,
        count(*) FILTER (kind = 'valid' AND first_in_table) AS clean_rows,
        count(*) FILTER (kind = 'valid' AND NOT first_in_table) AS repeat_rows,
        first(figure ORDER BY src_order) FILTER (kind = 'total') AS reported,
        coalesce(sum(figure) FILTER (kind = 'valid' AND first_in_file), 0) AS summed
    FROM marked
    GROUP BY source, file_id
)
SELECT * EXCLUDE (reported, summed),
    reported::DOUBLE AS reported_kusd, summed::DOUBLE AS summed_kusd, (summed - reported)::DOUBLE AS gap_kusd
FROM files
