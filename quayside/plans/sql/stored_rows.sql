-- uses: loadable_rows
SELECT * FROM loadable_rows
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY month)
