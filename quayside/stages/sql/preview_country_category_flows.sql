-- uses: flows_by_country_category
SELECT * FROM flows_by_country_category
