SELECT grc_code, industry_name, istans_code, ksic_code, rank() OVER (ORDER BY grc_code, istans_code) AS position
FROM industry_source,
    unnest(string_split(istans_codes, ' ')) AS istans (istans_code),
    unnest(string_split(ksic_codes, ' ')) AS ksic (ksic_code)
