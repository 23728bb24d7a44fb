clock_levels AS (
    SELECT code, metric, date_trunc('hour', hour_at) AS hour_at, avg(v) AS v
    FROM metric_rows
    WHERE v IS NOT NULL
    GROUP BY 1, 2, 3
)
