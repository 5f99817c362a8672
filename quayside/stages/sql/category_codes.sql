SELECT src_order, hs10, source_column, code
FROM concordance UNPIVOT (code FOR source_column IN (cat1_code, cat2_code, cat3_code, cat4_code, cat5_code))
