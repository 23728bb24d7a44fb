WITH entries AS (
    SELECT statn_nm AS station, dag_run_id, struct_pack(subway_id, updn_line, barvl_dt_sec, arvl_msg2) AS entry,
           max(event_at) AS shown_at
    FROM subway_arrivals
    WHERE statn_nm IS NOT NULL AND dag_run_id IS NOT NULL AND event_at IS NOT NULL
    GROUP BY ALL
),
boards AS (
    SELECT station, dag_run_id, max(shown_at) AS shown_at, list(entry ORDER BY entry) AS board FROM entries GROUP BY ALL
),
changes AS (
    SELECT *, board IS DISTINCT FROM lag(board) OVER (PARTITION BY station ORDER BY shown_at, dag_run_id) AS is_new
    FROM boards
),
streaks AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY station ORDER BY shown_at, dag_run_id) AS streak FROM changes)
SELECT station, first(dag_run_id ORDER BY shown_at, dag_run_id) AS first_run,
       last(dag_run_id ORDER BY shown_at, dag_run_id) AS last_run, min(shown_at) AS first_at, max(shown_at) AS last_at,
       count(*) AS runs, max(len(board)) AS entries
FROM streaks
GROUP BY station, streak
HAVING runs >= 3
