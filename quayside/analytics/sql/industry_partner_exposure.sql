-- uses: code_flows, partner_flows, industries
WITH sides AS (
    SELECT unnest(['export', 'import']) AS direction
), codes AS (
    SELECT year(month)::INT AS year, direction, hs10, sum(if(direction = 'export', export_kusd, import_kusd)) AS kusd
    FROM code_flows, sides
    GROUP BY ALL
    HAVING kusd > 0
), partners AS (
    SELECT year(month)::INT AS year, direction, leaf, country,
        sum(if(direction = 'export', export_kusd, import_kusd)) AS amount
    FROM partner_flows, sides
    GROUP BY ALL
    HAVING amount > 0
), mix AS (
    SELECT *, amount / sum(amount) OVER (PARTITION BY year, direction, leaf) AS part FROM partners
), estimates AS (
    SELECT year, direction, istans_code, length(istans_code)::INT AS level, country,
        sum(kusd * coalesce(part, 1))::DOUBLE AS estimated_kusd
    FROM codes
    JOIN (SELECT hs10, arg_min(cat5_name, src_order) AS leaf FROM concordance GROUP BY hs10) USING (hs10)
    JOIN (SELECT DISTINCT hsc, istans_code FROM industry_hs JOIN industries ON starts_with(isc5, istans_code))
        ON hsc = left(hs10, 6)
    LEFT JOIN mix USING (year, direction, leaf)
    GROUP BY ALL
)
SELECT *, estimated_kusd / sum(estimated_kusd) OVER (PARTITION BY year, direction, istans_code) AS share FROM estimates
