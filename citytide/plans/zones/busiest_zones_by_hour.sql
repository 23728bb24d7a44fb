WITH {{facts}}, {{zone_names}}, {{published_levels}}
SELECT metric, hour_of_day,
       row_number() OVER (PARTITION BY metric, hour_of_day ORDER BY mean_value DESC, code)::INT AS place,
       code, name, gu, mean_value, observations
FROM levels JOIN zone_names USING (code)
QUALIFY place <= 10
