WITH {{kept_readings}},
newest AS (
    SELECT lot_id, event_at AS reading_at, greatest(total_spaces - parked_cars, 0) AS free_spaces
    FROM kept_readings
    WHERE {{in_lookback}}
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY event_at DESC) = 1
),
stations AS (SELECT * FROM subway_stations WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)),
lots AS (SELECT * FROM parking_lots WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0))
SELECT station_id, lot_id, statn_nm AS station,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(l.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(l.lat)) * sin(radians(l.lon - s.lon) / 2) ** 2))) AS distance_m,
       reading_at, free_spaces
FROM stations s
JOIN lots l ON l.lat BETWEEN s.lat - 0.005 AND s.lat + 0.005
LEFT JOIN newest USING (lot_id)
WHERE distance_m <= 500
