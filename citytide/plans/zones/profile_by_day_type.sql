WITH {{facts}}
SELECT code, metric, hour_of_day,
       avg(v) FILTER (isodow(hour_at) <= 5) AS weekday_mean, avg(v) FILTER (isodow(hour_at) > 5) AS weekend_mean,
       count(*) FILTER (isodow(hour_at) <= 5) AS weekday_obs, count(*) FILTER (isodow(hour_at) > 5) AS weekend_obs
FROM metric_rows
WHERE v IS NOT NULL
GROUP BY ALL
