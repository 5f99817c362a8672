-- uses: stream_hs10_month_store
SELECT * FROM stream_hs10_month_store
WHERE EXISTS (SELECT 1 FROM hs_watchlist WHERE length(hs_code) IN (4, 6) AND starts_with(hs10, hs_code))
