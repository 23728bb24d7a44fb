WITH {{edges}},
sites AS (SELECT * FROM subway_stations QUALIFY row_number() OVER (PARTITION BY statn_nm ORDER BY station_id) = 1),
observations AS (
    SELECT event_at, lon, lat, congestion AS bus
    FROM (SELECT DISTINCT * FROM bus_positions)
    WHERE congestion IN (3, 4, 5)
    UNION ALL BY NAME
    SELECT event_at, lon, lat, barvl_dt_sec AS subway
    FROM (SELECT DISTINCT * FROM subway_arrivals) LEFT JOIN sites USING (statn_nm)
    WHERE barvl_dt_sec > 0
    UNION ALL BY NAME
    SELECT event_at, lon, lat, parked_cars / total_spaces AS parking
    FROM (SELECT DISTINCT * FROM parking_readings) LEFT JOIN parking_lots USING (lot_id)
    WHERE parked_cars >= 0 AND total_spaces > 0
),
places AS (SELECT DISTINCT lon, lat FROM observations),
{{located}}
SELECT code AS admin_dong_code, date_trunc('hour', event_at) AS hour_at,
       avg(bus) AS bus_congestion_avg, avg(subway) AS subway_wait_avg_s, avg(parking) AS parking_occupancy_avg,
       count(bus) AS bus_obs, count(subway) AS subway_obs, count(parking) AS parking_obs
FROM observations LEFT JOIN located USING (lon, lat)
WHERE event_at IS NOT NULL
GROUP BY 1, 2
