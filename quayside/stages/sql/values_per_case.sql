-- uses: flows_by_country
SELECT month, country, COLUMNS('port_(count|kusd|per_case)$') FROM flows_by_country
