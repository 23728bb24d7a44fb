WITH {{facts}}, {{published_levels}},
zones AS (
    SELECT DISTINCT admin_dong_code AS code FROM zone_boundaries WHERE code IS NOT NULL AND boundary_wkt IS NOT NULL
),
cells AS (
    SELECT *, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT code, unnest(['parking', 'bus', 'subway']) AS metric FROM zones)
)
SELECT code, metric, hour_of_day, mean_value,
       if(mean_value IS NULL, 0,
          1 + 5 * (rank() OVER (PARTITION BY metric ORDER BY mean_value NULLS LAST) - 1)
              // count(mean_value) OVER (PARTITION BY metric))::INT AS colour_class
FROM cells LEFT JOIN levels USING (code, metric, hour_of_day)
