-- uses: complete_links, industries
SELECT istans_code, hsc, isc5, industry_name FROM complete_links JOIN industries ON starts_with(isc5, istans_code)
