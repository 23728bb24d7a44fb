WITH fixes AS (
    SELECT * FROM bus_positions
    WHERE route_id IS NOT NULL AND event_at IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90
        AND NOT (lon = 0 AND lat = 0)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_at ORDER BY lon DESC, lat DESC, route_id DESC) = 1
),
moving AS (
    SELECT *, lon - lag(lon) OVER trip AS east, lat - lag(lat) OVER trip AS north
    FROM fixes
    WINDOW trip AS (PARTITION BY vehicle_id ORDER BY event_at)
    QUALIFY route_id = lag(route_id) OVER trip AND event_at - lag(event_at) OVER trip <= INTERVAL 10 MINUTE
),
bunched AS (
    SELECT DISTINCT a.vehicle_id, a.event_at, true AS is_bunched
    FROM moving a JOIN moving b USING (route_id)
    WHERE a.vehicle_id != b.vehicle_id AND abs(epoch_us(a.event_at) - epoch_us(b.event_at)) <= 60e6
        AND a.east * b.east + a.north * b.north > 0
        AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) <= 300
)
SELECT route_id, hour(event_at)::INT AS hour_of_day, count(*) AS reports, count(is_bunched) AS bunched_reports,
       count(DISTINCT vehicle_id) FILTER (is_bunched) AS bunched_vehicles
FROM moving LEFT JOIN bunched USING (vehicle_id, event_at)
GROUP BY ALL
