WITH RECURSIVE steps AS (
    SELECT idsite, identifier AS source,
           lead(identifier) OVER (PARTITION BY idsite, idvisit ORDER BY server_time, idlink_va) AS target
    FROM (SELECT DISTINCT * FROM clean_events WHERE identifier <> '')
),
edges AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY idsite, source) AS share
    FROM (SELECT *, count(*) AS weight FROM steps WHERE source <> target GROUP BY ALL)
),
nodes AS (
    SELECT idsite, source AS identifier, count(*) FILTER (source <> target) = 0 AS dangling,
           count(*) OVER (PARTITION BY idsite) AS n
    FROM steps
    GROUP BY idsite, source
),
scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, idsite, identifier, dangling, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(score * dangling::INT) OVER (PARTITION BY idsite) / n)
    FROM scores
    LEFT JOIN (
        SELECT e.idsite, target AS identifier, sum(score * share) AS inflow
        FROM scores s
        JOIN edges e ON e.idsite = s.idsite AND e.source = s.identifier
        GROUP BY e.idsite, target
    ) USING (idsite, identifier)
    WHERE iteration < 20
)
SELECT idsite, identifier, score FROM scores WHERE iteration = 20
