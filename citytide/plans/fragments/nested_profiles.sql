WITH {{facts}}, {{zone_names}}, {{published_slots}}, {{dense_days}}
SELECT code, name, gu, {'parking': parking, 'bus': bus, 'subway': subway} AS m,
       {'parking': parking_obs, 'bus': bus_obs, 'subway': subway_obs} AS obs
FROM dense_days JOIN zone_names USING (code)
