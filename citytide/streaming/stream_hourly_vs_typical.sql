WITH {{facts}},
history AS (
    SELECT code, metric, hour_of_day, avg(v) AS typical, min(v) AS lowest, max(v) AS highest
    FROM metric_rows
    WHERE hour_at < TIMESTAMP '2026-07-08'
    GROUP BY ALL
)
SELECT code, hour_at, metric, v AS metric_value, typical,
       CASE
           WHEN typical IS NULL THEN 'unknown' WHEN v > highest THEN 'high' WHEN v < lowest THEN 'low' ELSE 'usual'
       END AS verdict
FROM metric_rows LEFT JOIN history USING (code, metric, hour_of_day)
WHERE hour_at >= TIMESTAMP '2026-07-08' AND v IS NOT NULL
