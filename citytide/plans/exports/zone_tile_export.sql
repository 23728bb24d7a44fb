WITH {{edges}},
points AS (SELECT *, unnest([10, 12, 14]) AS zoom, radians(least(greatest(y1, -85.05), 85.05)) AS phi FROM edges),
placed AS (
    SELECT *, least(greatest(floor(2 ** zoom * (x1 + 180) / 360), 0), 2 ** zoom - 1)::INT AS x,
           least(greatest(floor(2 ** zoom * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2), 0), 2 ** zoom - 1)::INT AS y
    FROM points
),
tile_columns AS (
    SELECT zoom, code, unnest(generate_series(min(x), max(x))) AS tile_x, generate_series(min(y), max(y)) AS ys
    FROM placed
    GROUP BY zoom, code, shape_no, polygon_no
),
tiles AS (SELECT DISTINCT zoom, tile_x::INT AS tile_x, unnest(ys)::INT AS tile_y, code FROM tile_columns)
SELECT *, count(*) OVER (PARTITION BY zoom, tile_x, tile_y) AS zones_in_tile FROM tiles
