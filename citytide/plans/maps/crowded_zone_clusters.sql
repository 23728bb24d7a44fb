WITH RECURSIVE {{facts}}, {{neighbours}},
crowded AS MATERIALIZED (
    SELECT hour_of_day, code FROM facts SEMI JOIN zones USING (code) GROUP BY ALL HAVING avg(bus) >= 3.5
),
reach(hour_of_day, code, other) AS (
    SELECT hour_of_day, code, code FROM crowded
    UNION
    SELECT r.hour_of_day, r.code, b
    FROM reach r JOIN neighbours ON a = other JOIN crowded c ON c.code = b AND c.hour_of_day = r.hour_of_day
)
SELECT hour_of_day, code, min(other) AS cluster_code, count(*) AS cluster_size FROM reach GROUP BY ALL
