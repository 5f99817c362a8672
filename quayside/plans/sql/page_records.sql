-- uses: page_cells
SELECT page_id, hs4, saved_at, ((start - 2) // 5)::INT AS record_no,
    cells[start] AS hs6, cells[start + 1] AS hs6_name, cells[start + 2] AS hs6_name_en,
        cells[start + 3] AS effective_from
FROM (SELECT *, unnest(generate_series(2, len(cells), 5)) AS start FROM page_cells)
WHERE hs4 IN (SELECT left(hs10, 4) FROM concordance)
