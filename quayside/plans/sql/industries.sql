WITH tokens AS (
    SELECT src_order, industry_name, unnest(string_split(istans_codes, ' ')) AS istans_code,
        generate_subscripts(string_split(istans_codes, ' '), 1) AS place
    FROM industry_source
    WHERE ksic_codes IS NOT NULL
)
SELECT industry_name, istans_code
FROM tokens
WHERE length(istans_code) IN (2, 3, 4)
QUALIFY row_number() OVER (PARTITION BY istans_code ORDER BY place, src_order) = 1
