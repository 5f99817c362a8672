-- uses: clean_rows
WITH totals AS (
    SELECT month, country, direction, sum(ton) AS ton, sum(kusd) AS kusd
    FROM clean_rows
    WHERE source = 'raw_country_category' AND month IS NOT NULL AND country IS NOT NULL AND direction IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT month, country, unnest((SELECT list(DISTINCT direction) FROM totals)) AS direction FROM totals
)
SELECT month, country, direction, coalesce(ton, 0)::DOUBLE AS ton, coalesce(kusd, 0)::DOUBLE AS kusd
FROM grid LEFT JOIN totals USING (month, country, direction)
