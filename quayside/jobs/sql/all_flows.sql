-- uses: flows_by_category, flows_by_product, flows_by_country
SELECT '신성질별 수출입' AS dataset, * FROM flows_by_category
UNION ALL BY NAME SELECT '품목별 수출입' AS dataset, * FROM flows_by_product
UNION ALL BY NAME SELECT '국가별전체' AS dataset, * FROM flows_by_country
