-- uses: clean_rows
SELECT source, month, count(*) AS checked_rows,
    count(*) FILTER (gap > 0 AND gap <= 1) AS rounding_rows, count(*) FILTER (gap > 1) AS wrong_rows,
    max(gap)::DOUBLE AS max_gap_kusd, first(src_order ORDER BY gap DESC, src_order) AS worst_src_order
FROM (SELECT *, abs(balance_kusd - export_kusd + import_kusd) AS gap FROM clean_rows)
WHERE month IS NOT NULL AND gap IS NOT NULL
GROUP BY source, month
