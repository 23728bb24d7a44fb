WITH {{facts}}, {{clock_levels}},
shifted AS (SELECT *, unnest(range(-3, 4))::INT AS lag_hours FROM clock_levels WHERE metric = 'bus')
SELECT b.code, lag_hours, count(*) AS pairs,
       if(pairs >= 3 AND min(b.v) < max(b.v) AND min(p.v) < max(p.v), corr(b.v, p.v), NULL) AS correlation
FROM shifted b
JOIN clock_levels p ON p.metric = 'parking' AND p.code = b.code AND p.hour_at = b.hour_at + to_hours(lag_hours)
GROUP BY 1, 2
