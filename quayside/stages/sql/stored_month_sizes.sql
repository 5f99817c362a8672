-- uses: stored_rows
SELECT month, count(*) AS row_count FROM stored_rows GROUP BY month
