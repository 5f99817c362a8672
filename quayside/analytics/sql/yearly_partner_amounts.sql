-- uses: partner_flows
SELECT year(month)::INT AS year, leaf, direction, country, sum(amount) AS kusd
FROM (SELECT *, unnest(['export', 'import']) AS direction, unnest([export_kusd, import_kusd]) AS amount
    FROM partner_flows)
GROUP BY ALL
HAVING sum(amount) > 0
