SELECT DISTINCT left(hs10, 6) AS hs6, src_order, cat5_name, hs10, hs10_name, hs6_name
FROM concordance LEFT JOIN hs6_names ON hs6_names.hs6 = left(hs10, 6)
