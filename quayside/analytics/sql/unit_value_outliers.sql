-- uses: unit_values
SELECT *, per_ton / median_per_ton AS ratio
FROM unit_values
JOIN (SELECT hs10, direction, median(per_ton) AS median_per_ton FROM unit_values GROUP BY ALL HAVING count(*) >= 12)
    USING (hs10, direction)
WHERE abs(ln(ratio)) > 2
