SELECT * EXCLUDE (src_order), min(src_order) AS src_order FROM concordance GROUP BY ALL
