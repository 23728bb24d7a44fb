published_slots AS (
    SELECT code, hour_of_day, printf('%.3f', avg(parking))::DOUBLE AS parking, printf('%.3f', avg(bus))::DOUBLE AS bus,
           printf('%.3f', avg(subway))::DOUBLE AS subway, {{counts}}
    FROM facts
    GROUP BY code, hour_of_day
),
all_slots AS (
    SELECT code, hour_of_day, parking, bus, subway,
           coalesce(parking_obs, 0) AS parking_obs, coalesce(bus_obs, 0) AS bus_obs,
           coalesce(subway_obs, 0) AS subway_obs
    FROM (SELECT code, unnest(range(24))::INT AS hour_of_day FROM (SELECT DISTINCT code FROM facts))
    LEFT JOIN published_slots USING (code, hour_of_day)
)
