WITH {{edges}},
stations AS (FROM subway_stations QUALIFY row_number() OVER (PARTITION BY statn_nm ORDER BY station_id) = 1),
different AS (
    SELECT 'bus' AS feed, event_at, lon, lat, copies, congestion IN (3, 4, 5) AS has_value
    FROM (SELECT *, count(*) AS copies FROM bus_positions GROUP BY ALL)
    UNION ALL
    SELECT 'subway', event_at, lon, lat, copies, barvl_dt_sec > 0
    FROM (SELECT *, count(*) AS copies FROM subway_arrivals GROUP BY ALL) LEFT JOIN stations USING (statn_nm)
    UNION ALL
    SELECT 'parking', event_at, lon, lat, copies, parked_cars >= 0 AND total_spaces > 0
    FROM (SELECT *, count(*) AS copies FROM parking_readings GROUP BY ALL) LEFT JOIN parking_lots USING (lot_id)
),
places AS (SELECT DISTINCT lon, lat FROM different),
{{located}},
judged AS (
    SELECT *, coalesce(has_value AND event_at IS NOT NULL, false) AS is_usable
    FROM different LEFT JOIN located USING (lon, lat)
)
SELECT feed, event_at::DATE AS event_date, sum(copies)::BIGINT AS received, sum(copies - 1)::BIGINT AS repeated,
       count(*) FILTER (NOT is_usable) AS unusable, count(*) FILTER (is_usable AND code IS NULL) AS unplaced,
       count(code) FILTER (is_usable) AS published, count(DISTINCT code) FILTER (is_usable) AS zones
FROM judged
GROUP BY ALL
