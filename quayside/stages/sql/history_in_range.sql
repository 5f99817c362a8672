-- uses: stream_hs10_month_store
SELECT * FROM stream_hs10_month_store WHERE month >= DATE '2019-01-01'
