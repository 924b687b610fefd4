-- Every date from each site's first stored event to the archive's last, with its number of events.
WITH busy AS (
    SELECT idsite, server_time::DATE AS event_date, count(DISTINCT idlink_va) AS events
    FROM stored_events
    GROUP BY ALL
),
dates AS (
    SELECT idsite, max(event_date) AS last_busy_date,
           unnest(generate_series(min(event_date), (SELECT max(event_date) FROM busy), INTERVAL 1 DAY))::DATE AS date
    FROM busy
    GROUP BY idsite
)
SELECT d.idsite, date AS event_date, coalesce(events, 0) AS events, last_busy_date
FROM dates d
LEFT JOIN busy b ON b.idsite = d.idsite AND b.event_date = d.date
