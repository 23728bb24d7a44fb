SELECT admin_dong_code, hour_at, hour(hour_at)::INT AS hour_of_day, hour_at::DATE AS day,
       strftime(hour_at, '%Y-%m-%d') AS day_text
FROM zone_hourly
