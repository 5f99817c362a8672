-- uses: code_flows, hs6_names_from_pages
WITH versions AS (
    SELECT hs6, TRY_CAST(effective_from AS DATE) AS valid_from, min(hs6_name) AS hs6_name
    FROM (FROM hs6_names UNION ALL BY NAME FROM hs6_names_from_pages)
    WHERE hs6_name <> '' AND regexp_full_match(effective_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND valid_from >= DATE '0001-01-01'
    GROUP BY ALL
), flows AS (
    SELECT month, left(hs10, 6) AS hs6, sum(COLUMNS('_kusd$'))::DOUBLE FROM code_flows GROUP BY ALL
)
SELECT month, flows.hs6, hs6_name, valid_from, export_kusd, import_kusd
FROM flows LEFT JOIN versions ON flows.hs6 = versions.hs6 AND valid_from <= month
QUALIFY row_number() OVER (PARTITION BY month, flows.hs6 ORDER BY valid_from DESC) = 1
