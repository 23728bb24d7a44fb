WITH hourly AS (SELECT admin_dong_code AS code, count(*) AS n FROM zone_hourly GROUP BY 1),
listed AS (SELECT admin_dong_code AS code, count(*) AS n FROM zone_dim GROUP BY 1),
drawn AS (SELECT admin_dong_code AS code, count(*) AS n, count(boundary_wkt) AS shapes FROM zone_boundaries GROUP BY 1),
spellings AS (
    SELECT admin_dong_code AS code, count(*) AS n
    FROM (
        SELECT admin_dong_code, admin_dong, gu FROM zone_dim
        UNION SELECT admin_dong_code, dong, sigungu FROM zone_boundaries
    )
    GROUP BY 1
)
SELECT code, coalesce(hourly.n, 0) AS hourly_rows, coalesce(listed.n, 0) AS dim_rows,
       coalesce(drawn.n, 0) AS boundary_rows, coalesce(shapes, 0) AS shape_rows,
       coalesce(spellings.n, 0) AS name_variants,
       CASE
           WHEN shape_rows = 0 THEN 'no_shape' WHEN dim_rows = 0 THEN 'no_name'
           WHEN name_variants > 1 THEN 'name_conflict' WHEN hourly_rows = 0 THEN 'no_data' ELSE 'ok'
       END AS status
FROM hourly FULL JOIN listed USING (code) FULL JOIN drawn USING (code) FULL JOIN spellings USING (code)
WHERE code IS NOT NULL
