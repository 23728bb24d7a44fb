WITH {{facts}},
dated AS (SELECT *, hour_at::DATE < max(hour_at::DATE) OVER () AS is_old FROM metric_rows),
slots AS (
    SELECT code, metric, hour_of_day, printf('%.3f', avg(v) FILTER (is_old))::DOUBLE AS old_mean,
           printf('%.3f', avg(v))::DOUBLE AS new_mean, count(v) FILTER (is_old) AS old_obs, count(v) AS new_obs
    FROM dated
    GROUP BY 1, 2, 3
)
SELECT *, CASE
           WHEN code NOT IN (SELECT code FROM dated WHERE is_old) THEN 'new_zone'
           WHEN old_mean IS NULL THEN 'new_slot'
           ELSE 'changed'
       END AS change_kind
FROM slots
WHERE old_mean IS DISTINCT FROM new_mean
