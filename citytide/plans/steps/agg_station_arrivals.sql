WITH {{shown}}
SELECT station, {{nested_trains}} AS arrivals FROM shown GROUP BY station
