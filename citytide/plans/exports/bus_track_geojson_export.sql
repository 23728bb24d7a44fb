WITH fixes AS (
    SELECT vehicle_id, event_at,
           [lon, lat, (hour(event_at) * 3600 + minute(event_at) * 60 + second(event_at)) / 3600] AS ordinates
    FROM bus_positions
    WHERE event_at IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_at ORDER BY lon DESC, lat DESC) = 1
),
marked AS (
    SELECT *, event_at - lag(event_at) OVER (PARTITION BY vehicle_id ORDER BY event_at) <= INTERVAL 10 MINUTE AS goes_on
    FROM fixes
),
tracked AS (
    SELECT *, max(if(goes_on, NULL, event_at)) OVER (PARTITION BY vehicle_id ORDER BY event_at) AS started_at FROM marked
)
SELECT vehicle_id, started_at, if(count(*) = 1, 'Point', 'LineString') AS geometry_type,
       list([printf('%.5f', n)::DOUBLE FOR n IN ordinates] ORDER BY event_at) AS coordinates
FROM tracked
GROUP BY vehicle_id, started_at
