{{geometry}},
closed_shapes AS (
    SELECT * FROM geometry
    WHERE geometry_type IN ('Polygon', 'MultiPolygon') AND list_bool_and([r[1] = r[-1] FOR r IN flatten(coordinates)])
),
rings AS (
    SELECT shape_no, code, gu, polygon_no, generate_subscripts(g, 1) AS ring_no, unnest(g) AS r
    FROM (SELECT *, generate_subscripts(coordinates, 1) AS polygon_no, unnest(coordinates) AS g FROM closed_shapes)
),
all_edges AS MATERIALIZED (
    SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2, least(a, b) AS low, greatest(a, b) AS high
    FROM (SELECT * EXCLUDE (r), unnest(r) AS a, unnest(list_append(r[2:], r[1])) AS b FROM rings)
),
edges AS (SELECT * FROM all_edges WHERE code IS NOT NULL),
segments AS (
    SELECT DISTINCT code, low[1] AS x1, low[2] AS y1, high[1] AS x2, high[2] AS y2 FROM edges WHERE low != high
)
