{{geometry}},
features AS (
    SELECT row_number() OVER (ORDER BY code, name NULLS LAST, gu NULLS LAST, wkt) AS feature_pos,
           code, name, gu, geometry_type,
           [[[[printf('%.5f', n)::DOUBLE FOR n IN p] FOR p IN r] FOR r IN g] FOR g IN coordinates] AS coordinates
    FROM geometry
    WHERE code IS NOT NULL AND wkt IS NOT NULL
)
