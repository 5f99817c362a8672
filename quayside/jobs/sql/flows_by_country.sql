-- uses: measured_facts
SELECT month, country, COLUMNS('_count$'), COLUMNS('_kusd$'), COLUMNS('_per_case$'), COLUMNS('musd$')
FROM measured_facts
WHERE source = 'raw_country'
