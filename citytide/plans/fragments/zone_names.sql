{{listed_zones}},
zone_names AS (
    SELECT z.code, if(l.code IS NULL, z.code, l.name) AS name, if(l.code IS NULL, '', l.gu) AS gu
    FROM (SELECT DISTINCT code FROM facts) z
    LEFT JOIN listed l ON l.code = z.code
)
