SELECT src_order, industry_name, (generate_subscripts(string_split(istans_codes, ' '), 1) - 1)::INT AS place,
    unnest(string_split(istans_codes, ' ')) AS istans_code
FROM industry_source
