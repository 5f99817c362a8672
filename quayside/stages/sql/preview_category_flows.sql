-- uses: flows_by_category
SELECT * FROM flows_by_category
