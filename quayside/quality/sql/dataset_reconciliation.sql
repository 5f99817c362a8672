-- uses: leaf_flows, partner_flows, code_flows, clean_rows
WITH totals AS (
    SELECT source, month, sum(coalesce(export_kusd, 0)) AS exports, sum(coalesce(import_kusd, 0)) AS imports
    FROM (
        SELECT source, month, export_kusd, import_kusd FROM clean_rows WHERE source IN ('raw_product', 'raw_country')
        UNION ALL SELECT 'raw_category', month, export_kusd, import_kusd FROM leaf_flows
        UNION ALL SELECT 'raw_country_category', month, export_kusd, import_kusd FROM partner_flows
        UNION ALL SELECT 'raw_hs10', month, export_kusd, import_kusd FROM code_flows
    )
    WHERE month IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT unnest(['raw_category', 'raw_country_category', 'raw_product', 'raw_country',
        'raw_hs10']) AS source, month
    FROM totals
)
SELECT grid.source, grid.month, own.exports::DOUBLE AS export_kusd, own.imports::DOUBLE AS import_kusd,
    (own.exports - yardstick.exports)::DOUBLE AS export_gap_kusd,
        (own.imports - yardstick.imports)::DOUBLE AS import_gap_kusd
FROM grid
LEFT JOIN totals AS own ON own.source = grid.source AND own.month = grid.month
LEFT JOIN totals AS yardstick ON yardstick.source = 'raw_country' AND yardstick.month = grid.month
