WITH {{records}}
SELECT dag_run_id, station, strftime(max(event_at), '%Y-%m-%d %H:%M') AS received, count(*) AS trains,
       {{nested_trains}} AS arrivals
FROM records
WHERE dag_run_id IS NOT NULL
GROUP BY dag_run_id, station
