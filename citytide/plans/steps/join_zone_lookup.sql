WITH {{facts}}, {{zone_names}}
SELECT * FROM zone_names
