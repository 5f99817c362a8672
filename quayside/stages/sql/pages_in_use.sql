SELECT hs4, page_id, html FROM hs6_pages WHERE hs4 IN (SELECT left(hs10, 4) FROM concordance)
