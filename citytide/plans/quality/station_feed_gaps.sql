WITH run_ends AS (
    SELECT max(event_at) AS ended_at FROM subway_arrivals WHERE dag_run_id IS NOT NULL GROUP BY dag_run_id
),
gaps AS (
    SELECT statn_nm AS station, lag(event_at) OVER (PARTITION BY statn_nm ORDER BY event_at) AS silent_from,
           event_at AS silent_until
    FROM subway_arrivals
    WHERE statn_nm IS NOT NULL AND event_at IS NOT NULL
    QUALIFY silent_until > silent_from + INTERVAL 90 MINUTE
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS gap_s,
       (SELECT count(*) FROM run_ends WHERE ended_at > silent_from AND ended_at < silent_until) AS runs_missed
FROM gaps
