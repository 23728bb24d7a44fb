WITH {{facts}}, {{clock_levels}},
full_hours AS (SELECT * FROM clock_levels WHERE metric = 'parking' AND v >= 0.9),
starts AS (
    SELECT a.code, a.hour_at FROM full_hours a
    ANTI JOIN full_hours b ON a.code = b.code AND b.hour_at = a.hour_at - INTERVAL 1 HOUR
)
SELECT f.code, s.hour_at AS first_hour, max(f.hour_at) AS last_hour, count(*) AS length_hours, max(v) AS peak_occupancy
FROM full_hours f ASOF JOIN starts s ON f.code = s.code AND f.hour_at >= s.hour_at
GROUP BY 1, 2
