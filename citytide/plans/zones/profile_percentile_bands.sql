WITH {{facts}}
SELECT code, metric, hour_of_day, count(*) AS observations,
       quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90
FROM metric_rows
WHERE v IS NOT NULL
GROUP BY ALL
