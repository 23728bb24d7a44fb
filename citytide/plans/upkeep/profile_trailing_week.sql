WITH {{facts}}
SELECT as_of, code, hour_of_day, {{means}}, {{counts}}
FROM facts JOIN (SELECT DISTINCT hour_at::DATE AS as_of FROM facts) ON hour_at::DATE BETWEEN as_of - 6 AND as_of
GROUP BY 1, 2, 3
