SELECT * FROM concordance
