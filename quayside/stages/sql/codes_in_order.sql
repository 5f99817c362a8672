-- uses: code_ancestors
SELECT *, rank() OVER (ORDER BY hs10 NULLS LAST) AS position FROM code_ancestors
