-- uses: mappable_industries
SELECT * FROM mappable_industries QUALIFY row_number() OVER (PARTITION BY istans_code ORDER BY place, src_order) = 1
