-- uses: flows_by_product
SELECT * FROM flows_by_product
