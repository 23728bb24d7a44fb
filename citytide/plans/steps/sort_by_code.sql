WITH {{facts}}, {{zone_names}}
SELECT *, row_number() OVER (ORDER BY code) AS zone_pos FROM zone_names
