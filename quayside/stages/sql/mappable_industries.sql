-- uses: industry_tokens
SELECT * FROM industry_tokens WHERE length(istans_code) IN (2, 3, 4)
