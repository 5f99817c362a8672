-- uses: clean_rows
SELECT month, country, direction, coalesce(sum(ton), 0)::DOUBLE AS weight, coalesce(sum(kusd), 0)::DOUBLE AS amount
FROM clean_rows
WHERE source = 'raw_country_category' AND month IS NOT NULL AND country IS NOT NULL AND direction IS NOT NULL
GROUP BY month, country, direction
