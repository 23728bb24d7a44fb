WITH used AS (SELECT *, statn_nm AS station FROM subway_arrivals WHERE statn_nm IS NOT NULL AND dag_run_id IS NOT NULL),
picks AS (
    SELECT station, target_at, event_at AS newest_at, dag_run_id
    FROM (SELECT *, date_trunc('hour', event_at) + to_hours(unnest([0, 1, 2])) AS target_at FROM used)
    WHERE event_at BETWEEN target_at - INTERVAL 90 MINUTE AND target_at
    QUALIFY row_number() OVER (PARTITION BY station, target_at ORDER BY event_at DESC, dag_run_id DESC) = 1
)
SELECT picks.*, count(*) AS trains, min(barvl_dt_sec) FILTER (barvl_dt_sec > 0) AS next_eta_s
FROM picks JOIN used USING (station, dag_run_id)
GROUP BY ALL
