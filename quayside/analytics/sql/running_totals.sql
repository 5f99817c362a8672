-- uses: partner_flows
SELECT f.month, country, leaf, f.export_kusd::DOUBLE AS export_kusd, f.import_kusd::DOUBLE AS import_kusd,
    (sum(w.export_kusd) FILTER (year(w.month) = year(f.month)))::DOUBLE AS export_ytd_kusd,
    (sum(w.import_kusd) FILTER (year(w.month) = year(f.month)))::DOUBLE AS import_ytd_kusd,
    sum(w.export_kusd)::DOUBLE AS export_12m_kusd, sum(w.import_kusd)::DOUBLE AS import_12m_kusd,
    sum(w.export_kusd - w.import_kusd)::DOUBLE AS balance_12m_kusd, count(*) AS months_12m
FROM partner_flows AS f JOIN partner_flows AS w USING (country, leaf)
WHERE date_diff('month', w.month, f.month) BETWEEN 0 AND 11
GROUP BY f.month, country, leaf, f.export_kusd, f.import_kusd
