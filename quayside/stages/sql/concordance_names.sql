SELECT * EXCLUDE (cat1_code, cat2_code, cat3_code, cat4_code, cat5_code) FROM concordance
