WITH {{shown}}
SELECT station, row_number() OVER (ORDER BY {{station_order}})::INT AS station_pos FROM shown GROUP BY station
