SELECT * FROM subway_arrivals SEMI JOIN ({{newest_event}}) USING (dag_run_id)
