WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY idsite, identifier) AS reach
    FROM (SELECT DISTINCT idsite, idvisit, identifier FROM facts
          WHERE identifier <> '' AND views + outlinks + downloads > 0)
),
pairs AS (
    SELECT idsite, a.identifier, b.identifier AS other_identifier, count(*) AS shared_visits,
           count(*) / sqrt(any_value(a.reach * b.reach)) AS similarity
    FROM uses a
    JOIN uses b USING (idsite, idvisit)
    WHERE a.identifier <> b.identifier
    GROUP BY ALL
)
SELECT idsite, identifier,
       row_number() OVER (PARTITION BY idsite, identifier ORDER BY shared_visits DESC, other_identifier)::INT
           AS position,
       other_identifier, shared_visits, similarity
FROM pairs
WHERE shared_visits >= 2
QUALIFY position <= 10
