WITH {{edges}},
crossing AS (
    SELECT DISTINCT shape_no FROM all_edges s JOIN all_edges t USING (shape_no, polygon_no, ring_no)
    WHERE {{segments_cross}}
)
SELECT code, name AS dong, gu AS sigungu,
       CASE
           WHEN wkt IS NULL THEN 'no_shape'
           WHEN geometry_type IS NULL THEN 'unreadable'
           WHEN geometry_type NOT IN ('Polygon', 'MultiPolygon') THEN 'not_polygon'
           WHEN len(coordinates) = 0 THEN 'empty'
           WHEN list_bool_or([len(r) < 4 OR r[1] != r[-1] FOR r IN flatten(coordinates)]) THEN 'bad_ring'
           WHEN list_bool_or([abs(p[1]) > 180 OR abs(p[2]) > 90 FOR p IN flatten(flatten(coordinates))])
               THEN 'out_of_range'
           WHEN shape_no IN (SELECT shape_no FROM crossing) THEN 'self_crossing'
           WHEN code IS NULL THEN 'no_code'
           WHEN count(*) OVER (PARTITION BY code) > 1 THEN 'repeated_code'
           ELSE 'ok'
       END AS status
FROM geometry
