-- uses: label_flows, category_short
-- The rows of the four summary fact tables, with every derived measure.
WITH facts AS (
    SELECT source, cat1_name AS cat1, cat2_name AS cat2, cat3_name AS cat3, cat4_name AS cat4, cat5_name AS cat5,
        description, month, country, export_ton, import_ton, export_kusd AS exports, import_kusd AS imports
    FROM label_flows JOIN category_short ON cat5_name = leaf
    WHERE directed OR source = 'raw_country_category'
    UNION ALL BY NAME
    SELECT source, month, product_name AS cat1, country, export_ton, import_ton, export_kusd AS exports,
        import_kusd AS imports, export_cases AS export_count, import_cases AS import_count
    FROM clean_rows
    WHERE source IN ('raw_product', 'raw_country')
)
SELECT source, cat1, cat2, cat3, cat4, cat5, description, month, country,
    export_ton::DOUBLE AS export_ton, import_ton::DOUBLE AS import_ton,
    exports::DOUBLE AS export_kusd, imports::DOUBLE AS import_kusd,
    (exports + imports)::DOUBLE AS volume_kusd, (exports - imports)::DOUBLE AS balance_kusd,
    export_kusd / 1e3 AS export_musd, import_kusd / 1e3 AS import_musd,
    volume_kusd / 1e3 AS volume_musd, balance_kusd / 1e3 AS balance_musd,
    export_kusd / 1e5 AS export_100musd, import_kusd / 1e5 AS import_100musd,
    volume_kusd / 1e5 AS volume_100musd, balance_kusd / 1e5 AS balance_100musd,
    export_kusd / nullif(export_ton, 0) AS export_per_ton, import_kusd / nullif(import_ton, 0) AS import_per_ton,
    export_count, import_count,
    export_kusd / nullif(export_count, 0) AS export_per_case, import_kusd / nullif(import_count, 0) AS import_per_case
FROM facts
