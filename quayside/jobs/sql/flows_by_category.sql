-- uses: measured_facts
SELECT * EXCLUDE (source, country, export_count, import_count, export_per_case, import_per_case)
FROM measured_facts
WHERE source = 'raw_category'
