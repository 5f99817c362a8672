-- uses: clean_rows
WITH booked AS (
    SELECT country, sum(coalesce(kusd, 0) + coalesce(export_kusd, 0) + coalesce(import_kusd, 0)) AS amount
    FROM clean_rows
    GROUP BY country, source
), names AS (
    SELECT country, regexp_replace(lower(nfc_normalize(country)), '[\t-\r\x{85}\pZ]', '', 'g') AS spelling,
        coalesce(max(amount), 0) AS volume
    FROM (SELECT DISTINCT country FROM report_rows WHERE country IS NOT NULL) LEFT JOIN booked USING (country)
    GROUP BY country
)
SELECT country, first_value(country) OVER (PARTITION BY spelling ORDER BY volume DESC, country) AS usual_name,
    volume::DOUBLE AS volume_kusd
FROM names
QUALIFY country <> usual_name
