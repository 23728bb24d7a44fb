spelled AS (
    SELECT row_number() OVER () AS shape_no, admin_dong_code AS code, dong AS name, sigungu AS gu, boundary_wkt AS wkt,
           regexp_replace(trim(regexp_replace(upper(boundary_wkt), '\s+', ' ', 'g')), ' ?([(),]) ?', '\1', 'g') AS tidy,
           regexp_extract(tidy, '^[A-Z]+') AS keyword,
           -- The outline has p for every position and l for every list of positions.
           regexp_replace(tidy, '[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)? [-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?', 'p', 'g')
               AS dots,
           regexp_replace(dots, '\(p(,p)*\)', 'l', 'g') AS outline,
           trim(regexp_extract(tidy, '\(.*'), '()') AS body
    FROM zone_boundaries
),
geometry AS MATERIALIZED (
    SELECT shape_no, code, name, gu, wkt,
           CASE
               WHEN regexp_full_match(dots, 'POINT( EMPTY|\(p\))') THEN 'Point'
               WHEN regexp_full_match(dots, 'MULTIPOINT( EMPTY|\((p|\(p\))(,(p|\(p\)))*\))') THEN 'MultiPoint'
               WHEN regexp_full_match(outline, 'LINESTRING( EMPTY|l)') THEN 'LineString'
               WHEN regexp_full_match(outline, 'MULTILINESTRING( EMPTY|\(l(,l)*\))') THEN 'MultiLineString'
               WHEN regexp_full_match(outline, 'POLYGON( EMPTY|\(l(,l)*\))') THEN 'Polygon'
               WHEN regexp_full_match(outline, 'MULTIPOLYGON( EMPTY|\(\(l(,l)*\)(,\(l(,l)*\))*\))') THEN 'MultiPolygon'
               WHEN keyword = 'GEOMETRYCOLLECTION' AND len(replace(tidy, '(', '')) = len(replace(tidy, ')', ''))
                   THEN 'GeometryCollection'
           END AS geometry_type,
           if(body = '', [], [
               [[[try_cast(n AS DOUBLE) FOR n IN split(p, ' ')] FOR p IN split(r, ',')] FOR r IN split(g, '),(')]
               FOR g IN split(if(keyword = 'MULTIPOINT', translate(body, '()', ''), body), ')),((')
           ]) AS coordinates
    FROM spelled
)
