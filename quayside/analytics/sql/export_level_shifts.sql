-- uses: leaf_flows
WITH exports AS (
    SELECT leaf, month, export_kusd::DOUBLE AS kusd FROM leaf_flows WHERE export_kusd > 0
), series AS (
    SELECT leaf, month, year(month) * 12 + month(month) AS t, ln(1 + coalesce(kusd, 0)) AS y,
        row_number() OVER (PARTITION BY leaf ORDER BY month DESC) AS age
    FROM (SELECT DISTINCT leaf FROM exports)
    CROSS JOIN (SELECT DISTINCT month FROM exports)
    LEFT JOIN exports USING (leaf, month)
), splits AS (
    SELECT leaf, cut.month,
        count(*) FILTER (s.t < cut.t) AS months_before, count(*) FILTER (s.t >= cut.t) AS months_after,
        avg(s.y) FILTER (s.t < cut.t) AS earlier, avg(s.y) FILTER (s.t >= cut.t) AS later,
        avg(s.y) FILTER (s.age <= 6) AS recent,
        var_pop(s.y) FILTER (s.t < cut.t) * months_before + var_pop(s.y) FILTER (s.t >= cut.t) * months_after AS step_error,
        regr_syy(s.y, s.t) - pow(regr_sxy(s.y, s.t), 2) / regr_sxx(s.y, s.t) AS trend_error
    FROM series AS cut JOIN series AS s USING (leaf)
    GROUP BY leaf, cut.month
)
SELECT leaf, month, months_before, months_after, exp(earlier) - 1 AS before_kusd, exp(later) - 1 AS after_kusd,
    after_kusd / nullif(before_kusd, 0) AS factor
FROM splits
WHERE least(months_before, months_after) >= 6
QUALIFY row_number() OVER (PARTITION BY leaf ORDER BY round(step_error, 6), month) = 1
    AND abs(later - earlier) >= ln(3) AND step_error < trend_error AND abs(recent - later) < abs(recent - earlier)
