WITH {{facts}}, {{published_levels}},
stretches AS (
    SELECT code, metric, start, sum(mean_value::DECIMAL(30, 3)) AS total
    FROM (SELECT *, (hour_of_day + unnest([22, 23, 24])) % 24 AS start FROM levels)
    GROUP BY code, metric, start
    HAVING count(*) = 3
    QUALIFY row_number() OVER (PARTITION BY code, metric ORDER BY total DESC, start) = 1
)
SELECT code, metric, count(*)::INT AS filled_hours,
       first(hour_of_day ORDER BY mean_value DESC, hour_of_day) AS peak_hour, max(mean_value) AS peak_level,
       first(hour_of_day ORDER BY mean_value, hour_of_day) AS low_hour, min(mean_value) AS low_level,
       start AS window_start, total::DOUBLE / 3 AS window_level
FROM levels LEFT JOIN stretches USING (code, metric)
GROUP BY code, metric, start, total
