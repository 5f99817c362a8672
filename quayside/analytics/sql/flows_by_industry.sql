-- uses: code_flows, industries
SELECT month, istans_code, length(istans_code)::INT AS level, count(*) AS codes,
    sum(COLUMNS('_(ton|kusd)$'))::DOUBLE, sum(export_kusd - import_kusd)::DOUBLE AS balance_kusd
FROM code_flows
JOIN (SELECT DISTINCT hsc, istans_code FROM industry_hs JOIN industries ON starts_with(isc5, istans_code))
    ON hsc = left(hs10, 6)
WHERE hs10 IN (SELECT hs10 FROM concordance)
GROUP BY ALL
