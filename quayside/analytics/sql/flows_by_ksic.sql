-- uses: code_flows, industry_ksic
WITH classes AS (
    SELECT DISTINCT hsc, ksic_code
    FROM industry_hs JOIN industry_ksic ON left(isc5, 4) = istans_code
    WHERE length(istans_code) = 4 AND ksic_code <> ''
), allocated AS (
    SELECT *, count(*) OVER (PARTITION BY month, hs10) AS ways FROM code_flows LEFT JOIN classes ON hsc = left(hs10, 6)
)
SELECT year(month)::INT AS year, coalesce(ksic_code, 'unmapped') AS ksic_code, count(DISTINCT hs10) AS codes,
    sum(export_kusd / ways) AS export_kusd, sum(import_kusd / ways) AS import_kusd
FROM allocated
GROUP BY ALL
