WITH {{facts}}
SELECT code, hour_of_day, {{counts}} FROM facts GROUP BY code, hour_of_day
