-- uses: hs10_month_store_load, hs_bridge
SELECT month, hs10, product_name, hs10_name, cat1, cat2, cat3, cat4, cat5, COLUMNS('port_(ton|kusd)$')
FROM hs10_month_store_load JOIN hs_bridge USING (hs10)
