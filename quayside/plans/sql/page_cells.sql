-- The body cells of each page's result table. Of the named entities, only the common ones are known here.
WITH bodies AS (
    SELECT page_id, hs4, saved_at,
        regexp_extract(regexp_extract(coalesce(html, ''), '(?s)<table[^>]* id="TRS0107001Q_table".*?</table>'),
            '(?s)<tbody>(.*)</tbody>', 1) AS body
    FROM hs6_pages
), tokenised AS (
    SELECT * EXCLUDE (body),
        list_transform(regexp_extract_all(body, '(?s)<td[^>]*>(.*?)</td>', 1),
            lambda cell: regexp_extract_all(regexp_replace(cell, '<[^>]*>', '', 'g'), '&#?\w+;|[^&]+|&')) AS cells
    FROM bodies
), decoded AS (
    SELECT * REPLACE (list_transform(cells,
        lambda tokens: coalesce(array_to_string(list_transform(tokens, lambda token: CASE
        WHEN regexp_full_match(token, '&#x[0-9A-Fa-f]+;') THEN chr(TRY_CAST('0' || token[3:-2] AS INT))
        WHEN regexp_full_match(token, '&#[0-9]+;') THEN chr(TRY_CAST(token[3:-2] AS INT))
        ELSE CASE token WHEN '&amp;' THEN '&' WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&quot;' THEN '"'
            WHEN '&apos;' THEN '''' WHEN '&nbsp;' THEN ' ' WHEN '&middot;' THEN '·' ELSE token END
        END), ''), '')) AS cells)
    FROM tokenised
)
SELECT * REPLACE (list_transform(cells, lambda cell: trim(regexp_replace(cell, '[\t-\r\x{85}\pZ]+', ' ',
    'g'))) AS cells)
FROM decoded
