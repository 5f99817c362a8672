-- uses: hs6_names_from_pages
SELECT * FROM hs6_names_from_pages
