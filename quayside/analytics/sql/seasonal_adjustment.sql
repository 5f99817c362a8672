-- uses: leaf_flows
WITH series AS (
    SELECT leaf, month, coalesce(export_kusd, 0) AS kusd
    FROM (
        SELECT leaf, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM leaf_flows GROUP BY leaf
    ) LEFT JOIN leaf_flows USING (leaf, month)
), trended AS (
    SELECT *, CASE WHEN count(*) OVER around = 13
        THEN (2 * sum(kusd) OVER around - first_value(kusd) OVER around - last_value(kusd) OVER around) / 24
            END AS trend_kusd
    FROM series
    WINDOW around AS (PARTITION BY leaf ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
), factors AS (
    SELECT leaf, month(month) AS season, avg(kusd / trend_kusd) AS average,
        CASE WHEN count(*) OVER (PARTITION BY leaf) = 12
            THEN average / nullif(avg(average) OVER (PARTITION BY leaf), 0) END AS seasonal_factor
    FROM trended
    WHERE trend_kusd > 0
    GROUP BY leaf, season
)
SELECT trended.leaf, month, kusd::DOUBLE AS export_kusd, trend_kusd, seasonal_factor,
    kusd / nullif(seasonal_factor, 0) AS adjusted_kusd
FROM trended LEFT JOIN factors ON factors.leaf = trended.leaf AND season = month(month)
