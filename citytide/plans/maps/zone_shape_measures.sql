WITH {{edges}},
chosen AS (SELECT shape_no FROM closed_shapes QUALIFY row_number() OVER (PARTITION BY code ORDER BY wkt DESC) = 1),
boxed AS (
    SELECT *, min(x1) OVER zone AS min_lon, min(y1) OVER zone AS min_lat, max(x1) OVER zone AS max_lon,
           max(y1) OVER zone AS max_lat, 111.32 * cos(radians((min_lat + max_lat) / 2)) AS lon_km
    FROM edges SEMI JOIN chosen USING (shape_no)
    WINDOW zone AS (PARTITION BY code)
),
ring_sums AS (
    SELECT code, min_lon, min_lat, max_lon, max_lat, lon_km, polygon_no, ring_no,
           abs(sum(product)) / 2 * if(min(ring_no) = 1, 1, -1) AS area,
           sum(product * (x1 + x2 - 2 * min_lon)) / nullif(3 * sum(product), 0) AS east,
           sum(product * (y1 + y2 - 2 * min_lat)) / nullif(3 * sum(product), 0) AS north,
           sum(sqrt(((x2 - x1) * lon_km) ** 2 + ((y2 - y1) * 111.32) ** 2)) AS length_km
    FROM (SELECT *, (x1 - min_lon) * (y2 - min_lat) - (x2 - min_lon) * (y1 - min_lat) AS product FROM boxed)
    GROUP BY ALL
)
SELECT code, count(*) FILTER (ring_no = 1)::INT AS polygons, count(*) FILTER (ring_no > 1)::INT AS holes,
       min_lon, min_lat, max_lon, max_lat, sum(area * lon_km * 111.32) AS area_km2, sum(length_km) AS perimeter_km,
       if(area_km2 > 0, min_lon + sum(area * east) / sum(area), NULL) AS centre_lon,
       if(area_km2 > 0, min_lat + sum(area * north) / sum(area), NULL) AS centre_lat
FROM ring_sums
GROUP BY code, min_lon, min_lat, max_lon, max_lat
