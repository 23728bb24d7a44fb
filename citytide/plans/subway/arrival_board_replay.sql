WITH targets AS (
    SELECT day + to_minutes(unnest(range(0, 1440, 5))) AS target_at
    FROM (SELECT DISTINCT event_at::DATE AS day FROM subway_arrivals WHERE event_at IS NOT NULL)
),
events AS (SELECT event_at, max(dag_run_id) AS run FROM subway_arrivals WHERE event_at IS NOT NULL GROUP BY event_at),
picks AS (
    SELECT target_at, if(event_at >= target_at - INTERVAL 90 MINUTE, run, NULL) AS dag_run_id
    FROM targets ASOF LEFT JOIN events ON target_at >= event_at
),
runs AS (
    SELECT dag_run_id, count(DISTINCT [statn_nm]) AS stations, count(*) AS trains, max(event_at) AS ended_at
    FROM subway_arrivals
    GROUP BY dag_run_id
)
SELECT target_at, dag_run_id, coalesce(stations, 0) AS stations, coalesce(trains, 0) AS trains,
       strftime(coalesce(ended_at, target_at), '%Y-%m-%d %H:%M') AS snapshot_kst
FROM picks LEFT JOIN runs USING (dag_run_id)
