SELECT min(hour_at)::DATE AS first_date, max(hour_at)::DATE AS last_date, count(DISTINCT hour_at::DATE) AS days
FROM zone_hourly
