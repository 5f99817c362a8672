-- uses: hs10_month_store_load
WITH usable AS (
    SELECT hs_code, start_period, coalesce(nullif(end_period, '0'), '9999.12') AS last_period
    FROM hs_watchlist
    WHERE length(hs_code) IN (4, 6)
        AND regexp_full_match(start_period, '[0-9]{4}\.(0[1-9]|1[0-2])')
        AND regexp_full_match(last_period, '[0-9]{4}\.(0[1-9]|1[0-2])')
)
SELECT * FROM hs10_month_store_load
WHERE EXISTS (
    SELECT 1 FROM usable WHERE starts_with(hs10, hs_code)
        AND strftime(month, '%Y.%m') BETWEEN start_period AND last_period
)
