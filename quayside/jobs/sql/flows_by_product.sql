-- uses: measured_facts
SELECT month, cat1, COLUMNS('(ton|usd)$')
FROM measured_facts
WHERE source = 'raw_product'
