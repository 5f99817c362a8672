SELECT DISTINCT direction FROM raw_country_category WHERE direction IS NOT NULL
