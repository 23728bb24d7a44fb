WITH {{facts}}
SELECT code, hour_of_day, {{means}}, {{counts}}, max(hour_at)::DATE AS last_date FROM facts GROUP BY code, hour_of_day
