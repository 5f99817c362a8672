SELECT src_order, istans_codes, string_split(istans_codes, ' ')[1] AS first_code,
    len(string_split(istans_codes, ' '))::INT AS tokens
FROM industry_source
