-- uses: measured_products
SELECT month, product_code, product_name, COLUMNS('port_(ton|kusd)$|^balance_') FROM measured_products
