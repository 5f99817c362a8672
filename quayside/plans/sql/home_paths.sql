SELECT cat5_name AS leaf, cat1_name AS cat1, cat2_name AS cat2, cat3_name AS cat3, cat4_name AS cat4, cat5_name AS cat5
FROM concordance
WHERE list_count([cat1_name, cat2_name, cat3_name, cat4_name, cat5_name]) = 5
QUALIFY row_number() OVER (PARTITION BY cat5_name ORDER BY src_order) = 1
