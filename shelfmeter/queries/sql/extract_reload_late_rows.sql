SELECT idsite, year, month, day,
       count(*) FILTER (2 * idlink_va::HUGEINT <= (SELECT min(idlink_va)::HUGEINT + max(idlink_va) FROM log_events))
           AS rows_before,
       count(*) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'new' WHEN rows_before = rows_after THEN 'untouched' ELSE 'reloaded' END
           AS outcome
FROM extracted_events
GROUP BY idsite, year, month, day
