-- uses: code_flows
SELECT *, kusd / ton AS per_ton
FROM (
    SELECT hs10, 'export' AS direction, month, export_kusd::DOUBLE AS kusd, export_ton::DOUBLE AS ton FROM code_flows
    UNION ALL SELECT hs10, 'import', month, import_kusd, import_ton FROM code_flows
)
WHERE kusd > 0 AND ton > 0
