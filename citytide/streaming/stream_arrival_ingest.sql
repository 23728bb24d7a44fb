SELECT DISTINCT * FROM subway_arrivals WHERE dag_run_id IS NOT NULL AND event_at IS NOT NULL AND statn_nm IS NOT NULL
