SELECT admin_dong_code AS code, dong AS name, sigungu AS gu, boundary_wkt AS wkt
FROM zone_boundaries
WHERE code IS NOT NULL AND wkt IS NOT NULL
