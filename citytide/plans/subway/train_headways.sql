WITH spaced AS (
    SELECT *, barvl_dt_sec - lag(barvl_dt_sec) OVER reading AS headway
    FROM subway_arrivals
    WHERE statn_nm IS NOT NULL AND event_at IS NOT NULL AND barvl_dt_sec > 0
    WINDOW reading AS (PARTITION BY statn_nm, subway_id, updn_line, event_at ORDER BY barvl_dt_sec)
)
SELECT subway_id, updn_line, hour(event_at)::INT AS hour_of_day, count(*) AS headways, avg(headway) AS mean_s,
       median(headway::DOUBLE) AS median_s, stddev_samp(headway) AS spread_s
FROM spaced
WHERE headway > 0
GROUP BY ALL
