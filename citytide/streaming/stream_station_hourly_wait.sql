SELECT statn_nm AS station, date_trunc('hour', event_at) AS hour_at, count(*) AS predictions,
       count(*) FILTER (barvl_dt_sec > 0) AS timed_predictions,
       avg(barvl_dt_sec) FILTER (barvl_dt_sec > 0) AS wait_avg_s
FROM subway_arrivals
WHERE statn_nm IS NOT NULL AND event_at IS NOT NULL
GROUP BY ALL
