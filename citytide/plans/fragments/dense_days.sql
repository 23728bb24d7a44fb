dense_days AS (
    SELECT code, list(COLUMNS(* EXCLUDE (code, hour_of_day)) ORDER BY hour_of_day) FROM all_slots GROUP BY code
)
