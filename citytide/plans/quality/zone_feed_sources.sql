WITH {{edges}},
heard_stations AS (SELECT DISTINCT statn_nm FROM subway_arrivals WHERE event_at IS NOT NULL AND barvl_dt_sec > 0),
heard_lots AS (
    SELECT DISTINCT lot_id FROM parking_readings WHERE event_at IS NOT NULL AND parked_cars >= 0 AND total_spaces > 0
),
sources AS (
    SELECT 'subway' AS feed, ['listed', station_id::VARCHAR] AS source, lon, lat,
           statn_nm IN (FROM heard_stations) AND station_id = min(station_id) OVER (PARTITION BY statn_nm) AS heard
    FROM subway_stations
    UNION ALL
    SELECT 'subway', [statn_nm], NULL, NULL, true FROM heard_stations ANTI JOIN subway_stations USING (statn_nm)
    UNION ALL
    SELECT 'parking', [lot_id::VARCHAR], lon, lat, lot_id IN (FROM heard_lots)
    FROM parking_lots FULL JOIN heard_lots USING (lot_id)
    UNION ALL
    SELECT 'bus', [route_id::VARCHAR], lon, lat, event_at IS NOT NULL AND congestion IN (3, 4, 5) FROM bus_positions
),
places AS (SELECT DISTINCT lon, lat FROM sources),
{{located}}
SELECT code, feed, count(DISTINCT source) AS sources, count(DISTINCT source) FILTER (heard) AS reporting
FROM sources LEFT JOIN located USING (lon, lat)
GROUP BY code, feed
