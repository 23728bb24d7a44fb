facts AS (
    SELECT admin_dong_code AS code, hour_at, hour(hour_at)::INT AS hour_of_day,
           parking_occupancy_avg AS parking, bus_congestion_avg AS bus, subway_wait_avg_s AS subway
    FROM zone_hourly
    WHERE admin_dong_code IS NOT NULL AND hour_at IS NOT NULL
),
metric_rows AS (
    SELECT code, hour_at, hour_of_day,
           unnest(['parking', 'bus', 'subway']) AS metric, unnest([parking, bus, subway]) AS v
    FROM facts
)
