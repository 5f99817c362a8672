-- uses: partner_flows, home_paths
SELECT grouping(year, country, cat1)::INT AS rolled_up, year, country, cat1,
    sum(export_kusd)::DOUBLE AS export_kusd, sum(import_kusd)::DOUBLE AS import_kusd,
    sum(export_kusd + import_kusd)::DOUBLE AS volume_kusd, sum(export_kusd - import_kusd)::DOUBLE AS balance_kusd,
    count(DISTINCT leaf) AS leaves, count(DISTINCT country) AS countries
FROM (SELECT *, year(month)::INT AS year FROM partner_flows JOIN home_paths USING (leaf))
GROUP BY CUBE (year, country, cat1)
HAVING count(*) > 0
