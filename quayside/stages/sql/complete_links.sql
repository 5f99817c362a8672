SELECT * FROM industry_hs WHERE hsc IS NOT NULL AND isc5 IS NOT NULL
