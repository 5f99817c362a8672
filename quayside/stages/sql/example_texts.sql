-- uses: name_lists
SELECT *, replace(hs10_name, ' 기타,', '') || ' 등' AS examples FROM name_lists
