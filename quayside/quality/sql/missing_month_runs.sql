-- uses: report_rows
WITH present AS (
    SELECT DISTINCT leaf, direction, month
    FROM report_rows
    WHERE source = 'raw_category' AND kind = 'valid' AND month IS NOT NULL AND direction IN ('수출', '수입')
), expected AS (
    SELECT leaf, direction, unnest(generate_series(min(month), (SELECT max(month) FROM present),
        INTERVAL 1 MONTH))::DATE AS month
    FROM present
    GROUP BY leaf, direction
), missing AS (
    SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY leaf, direction ORDER BY month) AS run
    FROM (FROM expected EXCEPT FROM present)
)
SELECT leaf, direction, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months,
    max(month) = (SELECT max(month) FROM present) AS open_ended
FROM missing
GROUP BY leaf, direction, run
