-- uses: flows_by_hs10
SELECT * FROM flows_by_hs10
