-- Every row of the five reports with its kind, its month and leaf, and its readable figures as numbers.
WITH stacked AS (
    SELECT 'raw_category' AS source, * FROM raw_category
    UNION ALL BY NAME SELECT 'raw_country_category' AS source, * FROM raw_country_category
    UNION ALL BY NAME SELECT 'raw_product' AS source, * FROM raw_product
    UNION ALL BY NAME SELECT 'raw_country' AS source, * FROM raw_country
    UNION ALL BY NAME SELECT 'raw_hs10' AS source, * FROM raw_hs10
), bared AS (
    SELECT *, list_transform(
        [weight, amount, export_weight, import_weight, export_amount, import_amount, balance, export_count,
            import_count],
        lambda cell: nullif(trim(replace(cell, ',', ''), ' '), '')) AS texts
    FROM stacked
), parsed AS (
    SELECT *,
        list_transform(texts, lambda cell, place: CASE
            WHEN regexp_full_match(cell, '-?[0-9]{1,15}')
                OR (place <= 7 AND regexp_full_match(cell, '-?[0-9]{1,15}\.[0-9]{1,3}'))
            THEN TRY_CAST(cell AS DECIMAL(24, 3)) END) AS numbers,
        CASE WHEN regexp_full_match(period, '[0-9]{4}\.(0[1-9]|1[0-2])')
            THEN TRY_CAST(replace(period, '.', '-') || '-01' AS DATE) END AS month
    FROM bared
)
SELECT * EXCLUDE (texts, numbers),
    [period, country, direction, label, weight, amount, product_code, product_name, export_weight, import_weight,
        export_count, import_count, export_amount, import_amount, balance] AS cells,
    regexp_replace(substr(label, 2, length(label) - 2), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS leaf,
    numbers[1] AS ton, numbers[2] AS kusd, numbers[3] AS export_ton, numbers[4] AS import_ton,
    numbers[5] AS export_kusd, numbers[6] AS import_kusd, numbers[7] AS balance_kusd,
    numbers[8]::BIGINT AS export_cases, numbers[9]::BIGINT AS import_cases,
    CASE
        WHEN period = '총계' THEN 'total'
        WHEN source LIKE '%category' AND (label IS NULL OR label NOT LIKE '(%)') THEN 'subtotal'
        WHEN (period IS NOT NULL AND month IS NULL) OR list_count(numbers) < list_count(texts) THEN 'malformed'
        ELSE 'valid'
    END AS kind
FROM parsed
