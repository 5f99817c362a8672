SELECT cat5_name, string_agg(hs10_name, ', ' ORDER BY first_seen) AS hs10_name
FROM (SELECT COLUMNS('^cat._name$'), hs10_name, min(src_order) AS first_seen FROM concordance GROUP BY ALL)
GROUP BY cat5_name
