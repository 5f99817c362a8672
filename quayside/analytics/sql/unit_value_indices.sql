-- uses: unit_values
SELECT n.month, left(hs10, 2) AS hs2, direction, count(*) AS codes,
    sum(n.per_ton * b.ton) / sum(b.kusd) AS laspeyres, sum(n.kusd) / sum(b.per_ton * n.ton) AS paasche,
    sqrt(laspeyres * paasche) AS fisher, sum(n.kusd) / sum(b.kusd) / fisher AS volume_index
FROM unit_values AS n JOIN unit_values AS b USING (hs10, direction)
WHERE b.month = n.month - INTERVAL 1 YEAR
GROUP BY n.month, hs2, direction
