-- uses: category_long, name_lists
SELECT cat5_name, cat1_name, cat2_name, cat3_name, cat4_name, hs10_name AS examples, hs6_list, examples_full
FROM category_long JOIN name_lists USING (cat5_name)
