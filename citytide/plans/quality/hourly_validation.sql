WITH counted AS (
    SELECT *, sum(copies) OVER (PARTITION BY admin_dong_code, hour_at) AS rows_with_key
    FROM (SELECT *, count(*) AS copies FROM zone_hourly GROUP BY ALL)
)
SELECT * EXCLUDE (rows_with_key), concat_ws(',',
    CASE WHEN admin_dong_code IS NULL THEN 'no_code' END,
    CASE WHEN NOT regexp_full_match(admin_dong_code, '[0-9]{10}') THEN 'bad_code' END,
    CASE WHEN hour_at IS NULL THEN 'no_time' END,
    CASE WHEN hour_at != date_trunc('hour', hour_at) THEN 'off_hour' END,
    CASE WHEN coalesce(bus_congestion_avg, subway_wait_avg_s, parking_occupancy_avg) IS NULL THEN 'no_metric' END,
    CASE WHEN bus_congestion_avg NOT BETWEEN 3 AND 5 THEN 'bus_range' END,
    CASE WHEN subway_wait_avg_s < 0 OR NOT isfinite(subway_wait_avg_s) THEN 'subway_range' END,
    CASE WHEN parking_occupancy_avg NOT BETWEEN 0 AND 1 THEN 'parking_range' END,
    CASE WHEN admin_dong_code IS NOT NULL AND hour_at IS NOT NULL AND rows_with_key > 1 THEN 'repeated_key' END
) AS reasons
FROM counted
WHERE reasons != ''
