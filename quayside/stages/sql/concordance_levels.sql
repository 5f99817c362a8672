-- uses: concordance_names
SELECT * RENAME (cat1_name AS cat1, cat2_name AS cat2, cat3_name AS cat3, cat4_name AS cat4, cat5_name AS cat5)
FROM concordance_names
