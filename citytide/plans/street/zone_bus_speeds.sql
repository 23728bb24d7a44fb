WITH {{edges}}, places AS (SELECT DISTINCT lon, lat FROM bus_positions), {{located}},
fixes AS (
    SELECT * FROM bus_positions
    WHERE event_at IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_at ORDER BY lon DESC, lat DESC) = 1
),
steps AS (
    SELECT *, (epoch_us(event_at) - epoch_us(lag(event_at) OVER trip)) / 1e6 AS seconds,
           lag(lon) OVER trip AS from_lon, lag(lat) OVER trip AS from_lat,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(lat - from_lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(from_lat)) * sin(radians(lon - from_lon) / 2) ** 2))) AS metres
    FROM fixes
    WINDOW trip AS (PARTITION BY vehicle_id ORDER BY event_at)
)
SELECT code, hour(event_at)::INT AS hour_of_day, count(*) FILTER (is_sound) AS steps,
       sum(if(is_sound, metres, 0)) / 1000 AS distance_km,
       3.6 * sum(metres) FILTER (is_sound) / sum(seconds) FILTER (is_sound) AS speed_kmh,
       count(*) FILTER (NOT is_sound) AS rejected_steps
FROM (SELECT *, 3.6 * metres / seconds <= 120 AS is_sound FROM steps) JOIN located USING (lon, lat)
WHERE seconds <= 600
GROUP BY ALL
