SELECT dag_run_id, event_at
FROM subway_arrivals
WHERE {{in_lookback}}
QUALIFY row_number() OVER (ORDER BY event_at DESC, dag_run_id DESC NULLS LAST) = 1
