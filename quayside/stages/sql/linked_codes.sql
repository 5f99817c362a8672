-- uses: code_ancestors, complete_links
SELECT hs6, src_order, hs10, hs2, hs4, isc5 FROM code_ancestors JOIN complete_links ON hsc = hs6
