-- uses: leaf_flows, partner_flows, code_flows, category_short
WITH flows AS (
    SELECT 'raw_category' AS source, leaf AS subject, month, export_kusd, import_kusd FROM leaf_flows
    UNION ALL SELECT 'raw_country_category', leaf, month, export_kusd, import_kusd FROM partner_flows
    UNION ALL SELECT 'raw_hs10', hs10, month, export_kusd, import_kusd FROM code_flows
)
SELECT source, subject, count(DISTINCT month) AS months, min(month) AS first_month, max(month) AS last_month,
    sum(export_kusd)::DOUBLE AS export_kusd, sum(import_kusd)::DOUBLE AS import_kusd,
    sum(export_kusd + import_kusd) / nullif(any_value(whole), 0) AS volume_share
FROM (SELECT *, sum(export_kusd + import_kusd) OVER (PARTITION BY source) AS whole FROM flows)
WHERE CASE source
    WHEN 'raw_hs10' THEN NOT EXISTS (SELECT 1 FROM concordance WHERE hs10 = subject)
    ELSE NOT EXISTS (SELECT 1 FROM category_short WHERE cat5_name = subject) END
GROUP BY source, subject
