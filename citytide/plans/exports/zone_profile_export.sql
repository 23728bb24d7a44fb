WITH {{facts}}, {{zone_names}}, {{published_slots}}, covered AS ({{date_coverage}})
SELECT code, hour_of_day, name, gu, parking, bus, subway, parking_obs, bus_obs, subway_obs,
       (SELECT first_date FROM covered) AS first_date, (SELECT last_date FROM covered) AS last_date,
       (SELECT days FROM covered) AS days
FROM all_slots JOIN zone_names USING (code)
