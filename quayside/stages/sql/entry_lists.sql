-- uses: product_entries
SELECT cat5_name, string_agg(entry, ', ' ORDER BY src_order) AS entry FROM product_entries GROUP BY cat5_name
