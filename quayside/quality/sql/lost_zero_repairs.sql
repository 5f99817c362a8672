-- uses: code_flows
WITH listed AS (SELECT DISTINCT hs10 AS listed_as FROM concordance WHERE length(hs10) IN (9, 10))
SELECT hs10, listed_as, CASE length(hs10) WHEN 9 THEN 'report' ELSE 'concordance' END AS lost_in,
    count(*) AS months, sum(export_kusd + import_kusd)::DOUBLE AS volume_kusd
FROM code_flows JOIN listed ON lpad(hs10, 10, '0') = lpad(listed_as, 10, '0')
WHERE length(hs10) IN (9, 10) AND hs10 NOT IN (FROM listed)
GROUP BY hs10, listed_as
