-- uses: flows_by_country
SELECT * FROM flows_by_country
