-- uses: industry_tokens
SELECT *, length(istans_code)::INT AS level FROM industry_tokens
