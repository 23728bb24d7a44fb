count(parking) AS parking_obs, count(bus) AS bus_obs, count(subway) AS subway_obs
