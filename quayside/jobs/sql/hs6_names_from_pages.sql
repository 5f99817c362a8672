-- uses: page_records
SELECT DISTINCT hs6, hs6_name, hs6_name_en, effective_from FROM page_records
