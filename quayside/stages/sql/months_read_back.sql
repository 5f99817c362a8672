-- uses: stream_hs10_month_store
SELECT * FROM stream_hs10_month_store
