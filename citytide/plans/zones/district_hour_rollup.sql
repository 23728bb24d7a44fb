WITH {{facts}}, {{zone_names}},
placed AS (SELECT *, coalesce(gu, '') AS district FROM metric_rows JOIN zone_names USING (code) WHERE v IS NOT NULL)
SELECT if(district IS NULL, 'all', 'district') || if(hour_of_day IS NULL, '', '_hour') AS grain,
       metric, district, hour_of_day, avg(v) AS mean_value, count(*) AS observations, count(DISTINCT code) AS zones
FROM placed
GROUP BY metric, CUBE (district, hour_of_day)
