-- uses: page_cells, pages_in_use
SELECT page_id, hs4, (generate_subscripts(cells, 1) - 1)::INT AS cell_no, unnest(cells) AS cell
FROM page_cells SEMI JOIN pages_in_use USING (page_id)
