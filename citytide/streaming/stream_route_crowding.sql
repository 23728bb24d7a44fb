SELECT route_id, window_start, count(*) AS reports, count(*) FILTER (congestion = 5) AS crowded_reports,
       avg(congestion) AS mean_congestion
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, event_at) - to_minutes(unnest([0, 30, 60])) AS window_start
    FROM bus_positions
)
WHERE route_id IS NOT NULL AND event_at IS NOT NULL AND congestion IN (3, 4, 5)
GROUP BY ALL
