-- uses: partner_flows
WITH active AS (
    SELECT country, leaf, month,
        lag(month) OVER (PARTITION BY country, leaf ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts
    FROM partner_flows
    WHERE export_kusd > 0
), spells AS (
    SELECT country, count(*)::INT AS months, max(month) = (SELECT max(month) FROM partner_flows) AS running
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY country, leaf ORDER BY month) AS spell FROM active)
    GROUP BY country, leaf, spell
), lengths AS (
    SELECT country, months, (sum(count(*)) OVER (PARTITION BY country ORDER BY months DESC))::BIGINT AS at_risk,
        count(*) FILTER (NOT running) AS ended, count(*) FILTER (running) AS censored
    FROM spells
    GROUP BY country, months
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY country ORDER BY months) AS survival FROM lengths
