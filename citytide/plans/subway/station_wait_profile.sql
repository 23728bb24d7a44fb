WITH waits AS (
    SELECT statn_nm AS station, subway_id, updn_line, event_at, min(barvl_dt_sec) AS wait_s
    FROM subway_arrivals
    WHERE statn_nm IS NOT NULL AND event_at IS NOT NULL AND barvl_dt_sec > 0
    GROUP BY ALL
)
SELECT station, subway_id, updn_line, hour(event_at)::INT AS hour_of_day, count(*) AS readings,
       count(DISTINCT event_at::DATE) AS days_seen, avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s
FROM waits
GROUP BY ALL
