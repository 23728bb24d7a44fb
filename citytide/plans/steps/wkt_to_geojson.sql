WITH {{geometry}}
SELECT code, geometry_type, coordinates FROM geometry WHERE code IS NOT NULL AND wkt IS NOT NULL
