-- uses: leaf_flows, partner_flows, code_flows
WITH code_leaves AS (
    SELECT hs10, first(cat5_name ORDER BY src_order) AS leaf FROM concordance WHERE cat5_name IS NOT NULL GROUP BY hs10
)
SELECT month, leaf, a::DOUBLE AS category_kusd, b::DOUBLE AS country_kusd, c::DOUBLE AS hs10_kusd,
    list_count([a, b, c])::INT AS sources, (list_max([a, b, c]) - list_min([a, b, c]))::DOUBLE AS spread_kusd
FROM (SELECT month, leaf, export_kusd AS a FROM leaf_flows)
FULL JOIN (SELECT month, leaf, sum(export_kusd) AS b FROM partner_flows GROUP BY ALL) USING (month, leaf)
FULL JOIN (SELECT month, leaf, sum(export_kusd) AS c FROM code_flows JOIN code_leaves USING (hs10) GROUP BY ALL)
    USING (month, leaf)
