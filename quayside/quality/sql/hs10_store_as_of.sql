-- uses: loadable_rows
WITH shown AS (
    SELECT * FROM (SELECT DISTINCT batch_id AS as_of_batch_id FROM raw_hs10)
    JOIN loadable_rows ON batch_id <= as_of_batch_id
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY as_of_batch_id, month)
)
SELECT as_of_batch_id, year(month)::INT AS year, left(hs10, 2) AS hs2,
    count(DISTINCT month) AS months, count(DISTINCT hs10) AS codes,
    sum(coalesce(export_kusd, 0))::DOUBLE AS export_kusd, sum(coalesce(import_kusd, 0))::DOUBLE AS import_kusd
FROM shown
WHERE hs10 IS NOT NULL
GROUP BY ALL
