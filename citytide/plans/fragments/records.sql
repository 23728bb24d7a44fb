records AS (
    SELECT dag_run_id, event_at, statn_nm AS station, subway_id, updn_line, {{line_label}} AS line,
           coalesce(train_line_nm, '') AS service, coalesce(updn_line, '') AS updn, barvl_dt_sec AS eta_s,
           coalesce(arvl_msg2, '') AS msg, coalesce(terminal_statn_nm, '') AS dest,
           coalesce(is_last_train, false) AS is_last
    FROM subway_arrivals
)
