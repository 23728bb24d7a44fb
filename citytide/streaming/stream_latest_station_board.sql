WITH {{records}},
current_rows AS (
    SELECT * FROM records
    WHERE station IS NOT NULL AND dag_run_id IS NOT NULL AND event_at IS NOT NULL
    QUALIFY dag_run_id = first_value(dag_run_id) OVER (PARTITION BY station ORDER BY event_at DESC, dag_run_id DESC)
)
SELECT station, row_number() OVER (PARTITION BY station ORDER BY {{board_order}})::INT AS arrival_pos, dag_run_id,
       strftime(max(event_at) OVER (PARTITION BY station), '%Y-%m-%d %H:%M') AS received,
       subway_id, service, updn, eta_s, msg, dest, is_last
FROM current_rows
