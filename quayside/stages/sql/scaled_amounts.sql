-- uses: measured_products
SELECT month, product_code, product_name, COLUMNS('port_(ton|.*usd)$') FROM measured_products
