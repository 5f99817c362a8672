-- uses: report_rows
WITH names AS (
    SELECT DISTINCT cat5_name AS name, regexp_replace(lower(nfc_normalize(cat5_name)), '[\t-\r\x{85}\pZ]', '', 'g') AS b
    FROM concordance
    WHERE cat5_name IS NOT NULL
), unknown_leaves AS (
    SELECT DISTINCT leaf, regexp_replace(lower(nfc_normalize(leaf)), '[\t-\r\x{85}\pZ]', '', 'g') AS a
    FROM report_rows
    WHERE source LIKE '%category' AND kind = 'valid' AND leaf NOT IN (SELECT name FROM names)
), qualifying AS (
    SELECT leaf, name, (a <> b)::INT AS distance
    FROM unknown_leaves JOIN names ON abs(length(a) - length(b)) <= 1
    WHERE list_bool_or(list_transform(generate_series(0, length(a)), lambda kept: left(a, kept) = left(b, kept) AND (
        substr(a, kept + 2) IN (substr(b, kept + 1), substr(b, kept + 2))
            OR substr(a, kept + 1) = substr(b, kept + 2))))
    QUALIFY distance = min(distance) OVER (PARTITION BY leaf)
)
SELECT leaf, min(name) AS suggestion, min(distance) AS distance, count(name) AS candidates
FROM unknown_leaves LEFT JOIN qualifying USING (leaf)
GROUP BY leaf
