-- uses: flows_by_category
SELECT cat1, cat2, cat3, cat4, cat5, description, month, COLUMNS('port_(ton|kusd)$') FROM flows_by_category
