WITH {{facts}}, {{zone_names}}, {{published_slots}}
SELECT code, hour_of_day, name, gu, parking, bus, subway, parking_obs, bus_obs, subway_obs
FROM published_slots JOIN zone_names USING (code)
