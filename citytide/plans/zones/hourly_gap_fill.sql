WITH {{facts}}, {{clock_levels}},
steps AS (
    SELECT *, lead(v) OVER series AS next_v, date_diff('hour', hour_at, lead(hour_at) OVER series) AS span
    FROM clock_levels
    WINDOW series AS (PARTITION BY code, metric ORDER BY hour_at)
)
SELECT code, metric, hour_at, v AS metric_value, false AS is_filled FROM clock_levels
UNION ALL
SELECT code, metric, hour_at + to_hours(ahead), v + (next_v - v) * ahead / span, true
FROM (SELECT *, unnest(range(1, span)) AS ahead FROM steps WHERE span <= 4)
