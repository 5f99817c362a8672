-- uses: flows_by_product
SELECT month, cat1, COLUMNS('_(ton|kusd)$') FROM flows_by_product
