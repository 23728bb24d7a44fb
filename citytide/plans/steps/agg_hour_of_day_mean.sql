WITH {{facts}}
SELECT code, hour_of_day, {{means}} FROM facts GROUP BY code, hour_of_day
