-- uses: loadable_rows
WITH reloads AS (
    SELECT month, batch_id, lag(batch_id) OVER (PARTITION BY month ORDER BY batch_id) AS previous_batch_id
    FROM (SELECT DISTINCT month, batch_id FROM loadable_rows)
    QUALIFY previous_batch_id IS NOT NULL
), versions AS (
    SELECT month AS of_month, batch_id AS of_batch, hs10,
        list_transform([sum(export_ton), sum(import_ton), sum(export_kusd), sum(import_kusd)],
            lambda x: coalesce(x, 0)) AS sums
    FROM loadable_rows
    WHERE hs10 IS NOT NULL
    GROUP BY month, batch_id, hs10
)
SELECT month, batch_id, hs10, previous_batch_id,
    CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'revised' END AS change_type,
    was[1]::DOUBLE AS old_export_ton, became[1]::DOUBLE AS new_export_ton,
    was[2]::DOUBLE AS old_import_ton, became[2]::DOUBLE AS new_import_ton,
    was[3]::DOUBLE AS old_export_kusd, became[3]::DOUBLE AS new_export_kusd,
    was[4]::DOUBLE AS old_import_kusd, became[4]::DOUBLE AS new_import_kusd
FROM (SELECT reloads.*, hs10, sums AS was FROM reloads JOIN versions ON of_month = month
    AND of_batch = previous_batch_id)
FULL JOIN (SELECT reloads.*, hs10, sums AS became FROM reloads JOIN versions ON of_month = month
    AND of_batch = batch_id)
    USING (month, batch_id, previous_batch_id, hs10)
WHERE was IS DISTINCT FROM became
