{{records}},
shown AS (SELECT * FROM records SEMI JOIN ({{newest_event}}) USING (dag_run_id))
