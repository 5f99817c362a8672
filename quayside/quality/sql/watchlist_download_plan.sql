-- uses: code_flows
WITH usable AS (
    SELECT hs_code, start_period,
        coalesce(nullif(end_period, '0'), strftime(current_date - INTERVAL 1 MONTH, '%Y.%m')) AS last_period
    FROM hs_watchlist
    WHERE length(hs_code) IN (4, 6)
        AND regexp_full_match(start_period, '[0-9]{4}\.(0[1-9]|1[0-2])')
        AND regexp_full_match(last_period, '[0-9]{4}\.(0[1-9]|1[0-2])')
), wanted AS (
    SELECT hs_code, last_period, unnest(generate_series(
        try_strptime(start_period, '%Y.%m'), try_strptime(last_period, '%Y.%m'), INTERVAL 1 MONTH))::DATE AS month
    FROM usable
), lacking AS (
    SELECT DISTINCT hs_code, month
    FROM wanted
    WHERE NOT EXISTS (SELECT 1 FROM code_flows AS f WHERE f.month = wanted.month AND starts_with(hs10, hs_code))
)
SELECT hs_code, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months
FROM (SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY hs_code ORDER BY month) AS run
    FROM lacking)
GROUP BY hs_code, run
