SELECT idsite, event_date, events, list_median(history) AS baseline,
       list_median(list_transform(history, lambda earlier: abs(earlier - list_median(history)))) AS spread,
       (events - baseline) / greatest(spread, 1) AS score, CASE WHEN score > 6 THEN 'spike' ELSE 'drop' END AS kind
FROM (
    SELECT *, list(events::DOUBLE) OVER (PARTITION BY idsite ORDER BY event_date
                                         ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS history
    FROM site_days
    WHERE event_date <= last_busy_date
)
WHERE len(history) = 28 AND (score > 6 OR score < -3)
