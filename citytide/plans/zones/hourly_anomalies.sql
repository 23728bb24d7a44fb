WITH {{facts}}, {{clock_levels}}
SELECT a.code, a.metric, a.hour_at, a.v AS metric_value, count(*) AS peers, avg(b.v) AS typical,
       stddev_samp(b.v) AS spread, (a.v - typical) / spread AS score
FROM clock_levels a
JOIN clock_levels b
  ON a.code = b.code AND a.metric = b.metric AND hour(a.hour_at) = hour(b.hour_at) AND a.hour_at != b.hour_at
GROUP BY 1, 2, 3, 4
HAVING peers >= 7 AND spread > 0.0001 AND abs(score) > 3
