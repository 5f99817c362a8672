-- uses: stored_rows
SELECT month, strftime(month, '%Y-%m') AS month_label, strftime(month, '%Y년%m월') AS month_label_ko, batch_id,
    (SELECT count(DISTINCT batch_id) FROM loadable_rows WHERE month = stored_rows.month) AS loads,
    count(*) AS row_count, count(DISTINCT hs10) AS codes, count(DISTINCT left(hs10, 4)) AS headings
FROM stored_rows
GROUP BY month, batch_id
