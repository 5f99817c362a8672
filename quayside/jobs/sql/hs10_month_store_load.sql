-- uses: stored_rows
SELECT month, hs10, hs6, product_name, COLUMNS('_(ton|kusd)$')::DOUBLE FROM stored_rows
