avg(parking) AS parking, avg(bus) AS bus, avg(subway) AS subway
