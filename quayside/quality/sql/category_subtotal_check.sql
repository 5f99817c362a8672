-- uses: report_rows
WITH headings AS (
    SELECT src_order, file_id, period, label, kusd,
        lead(src_order) OVER (PARTITION BY file_id ORDER BY src_order) AS until
    FROM report_rows
    WHERE source = 'raw_category' AND kind = 'subtotal' AND label IS NOT NULL
), beneath AS (
    SELECT DISTINCT h.src_order, r.cells, r.kusd
    FROM headings AS h JOIN report_rows AS r
        ON r.file_id = h.file_id AND r.src_order > h.src_order AND (h.until IS NULL OR r.src_order < h.until)
    WHERE r.source = 'raw_category' AND r.kind = 'valid'
)
SELECT src_order, file_id, period, label, count(cells) AS leaf_rows, headings.kusd::DOUBLE AS reported_kusd,
    coalesce(sum(beneath.kusd), 0)::DOUBLE AS summed_kusd,
    (coalesce(sum(beneath.kusd), 0) - headings.kusd)::DOUBLE AS gap_kusd
FROM headings LEFT JOIN beneath USING (src_order)
GROUP BY src_order, file_id, period, label, headings.kusd
