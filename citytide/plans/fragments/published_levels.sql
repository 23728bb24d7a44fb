levels AS (
    SELECT code, metric, hour_of_day, printf('%.3f', avg(v))::DOUBLE AS mean_value, count(*) AS observations
    FROM metric_rows
    WHERE v IS NOT NULL
    GROUP BY 1, 2, 3
)
