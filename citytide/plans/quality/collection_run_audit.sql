WITH runs AS (
    SELECT dag_run_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
           list_distinct(list(statn_nm)) AS names, min(event_at) AS first_event, max(event_at) AS last_event
    FROM (SELECT *, count(*) AS copies FROM subway_arrivals WHERE dag_run_id IS NOT NULL GROUP BY ALL)
    GROUP BY dag_run_id
    HAVING last_event IS NOT NULL
),
paired AS (
    SELECT *, lag(dag_run_id) OVER in_turn AS previous_run, lag(names) OVER in_turn AS previous_names
    FROM runs
    WINDOW in_turn AS (ORDER BY last_event, dag_run_id)
)
SELECT dag_run_id, row_count, distinct_rows, len(names) AS stations, first_event, last_event, previous_run,
       len(list_distinct(list_concat(names, previous_names))) - len(previous_names) AS stations_gained,
       len(previous_names) + stations_gained - len(names) AS stations_lost
FROM paired
