WITH reports AS (
    SELECT *, (event_at - INTERVAL 4 HOUR)::DATE AS service_date
    FROM subway_arrivals
    WHERE is_last_train AND statn_nm IS NOT NULL AND event_at IS NOT NULL
)
SELECT service_date, statn_nm AS station, subway_id, updn_line, count(*) OVER night AS reports, event_at AS reported_at,
       if(barvl_dt_sec > 0, event_at + to_seconds(barvl_dt_sec), NULL) AS expected_at,
       coalesce(terminal_statn_nm, '') AS dest
FROM reports
WINDOW night AS (PARTITION BY service_date, statn_nm, subway_id, updn_line)
QUALIFY row_number() OVER (
    night ORDER BY event_at DESC, barvl_dt_sec DESC NULLS LAST, terminal_statn_nm DESC NULLS LAST
) = 1
