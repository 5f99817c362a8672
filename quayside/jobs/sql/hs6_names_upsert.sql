-- uses: page_records
WITH incoming AS (
    SELECT hs6, hs6_name, hs6_name_en, effective_from
    FROM page_records
    WHERE hs6 <> '' AND hs6_name <> ''
    QUALIFY row_number() OVER (PARTITION BY hs6 ORDER BY saved_at DESC, page_id DESC, record_no DESC) = 1
)
SELECT *, CASE (
        SELECT bool_and([s.hs6_name, s.hs6_name_en, s.effective_from]
            IS NOT DISTINCT FROM [incoming.hs6_name, incoming.hs6_name_en, incoming.effective_from])
        FROM hs6_names AS s WHERE s.hs6 = incoming.hs6
    ) WHEN true THEN 'unchanged' WHEN false THEN 'updated' ELSE 'inserted' END AS status
FROM incoming
UNION ALL
SELECT DISTINCT hs6, hs6_name, hs6_name_en, effective_from, 'kept' FROM hs6_names ANTI JOIN incoming USING (hs6)
