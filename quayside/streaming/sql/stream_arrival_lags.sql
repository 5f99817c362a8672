-- uses: report_rows
SELECT saved_at::DATE AS saved_day, date_diff('month', month, saved_at)::INT AS lag_months,
    count(*) AS row_count, coalesce(sum(kusd), 0)::DOUBLE AS kusd
FROM report_rows
WHERE source = 'raw_country_category' AND kind = 'valid' AND month IS NOT NULL
GROUP BY saved_day, lag_months
