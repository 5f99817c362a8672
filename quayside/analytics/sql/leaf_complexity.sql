-- uses: partner_flows
-- The products here have 128 bits. The job itself also handles totals too large for that.
WITH RECURSIVE cells AS (
    SELECT country, leaf, (sum(import_kusd) * 1000)::HUGEINT AS x FROM partner_flows GROUP BY ALL HAVING x > 0
), links AS (
    SELECT country, leaf FROM cells
    QUALIFY x * sum(x) OVER () >= sum(x) OVER (PARTITION BY country) * sum(x) OVER (PARTITION BY leaf)
), edges AS (
    SELECT 'country' AS kind, country AS member, leaf AS other FROM links
    UNION ALL SELECT 'leaf', leaf, country FROM links
), scores (pass, kind, member, score) AS (
    SELECT 0, kind, member, count(*)::DOUBLE FROM edges GROUP BY kind, member
    UNION ALL
    SELECT pass + 1, edges.kind, edges.member, avg(score)
    FROM edges JOIN scores ON scores.member = other AND scores.kind <> edges.kind
    WHERE pass < 10
    GROUP BY pass, edges.kind, edges.member
)
SELECT kind, member, (max(score) FILTER (pass = 0))::BIGINT AS degree,
    max(score) FILTER (pass = 9) AS score_9, max(score) FILTER (pass = 10) AS score_10
FROM scores
GROUP BY kind, member
