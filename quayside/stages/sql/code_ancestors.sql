SELECT src_order, hs10, left(hs10, 2) AS hs2, left(hs10, 4) AS hs4, left(hs10, 6) AS hs6 FROM concordance
