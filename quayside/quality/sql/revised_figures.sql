-- uses: clean_rows
SELECT month, country, direction, leaf, count(*) AS versions,
    first(kusd ORDER BY src_order)::DOUBLE AS first_kusd, last(kusd ORDER BY src_order)::DOUBLE AS last_kusd,
    coalesce(sum(kusd), 0)::DOUBLE AS summed_kusd,
    coalesce(list_sum(list(kusd ORDER BY src_order)[:-2]), 0)::DOUBLE AS overcount_kusd
FROM clean_rows
WHERE source = 'raw_country_category' AND month IS NOT NULL AND country IS NOT NULL AND direction IS NOT NULL
GROUP BY month, country, direction, leaf
HAVING count(*) > 1
