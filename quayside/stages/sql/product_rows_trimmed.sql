-- uses: product_rows_with_units
SELECT * EXCLUDE (product_code, balance_kusd) FROM product_rows_with_units
