SELECT src_order, cat5_name, hs10, hs10_name, hs10_name || '(' || hs10 || ')' AS entry FROM concordance
