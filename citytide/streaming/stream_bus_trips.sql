WITH marked AS (
    SELECT *, if(congestion IN (3, 4, 5), congestion, NULL) AS known,
           coalesce(event_at > lag(event_at) OVER bus + INTERVAL 10 MINUTE, true) AS is_new
    FROM bus_positions
    WHERE event_at IS NOT NULL
    WINDOW bus AS (PARTITION BY vehicle_id ORDER BY event_at)
)
SELECT vehicle_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS reports,
       avg(known) AS mean_congestion, max(known) AS max_congestion
FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY vehicle_id ORDER BY event_at) AS trip FROM marked)
GROUP BY vehicle_id, trip
