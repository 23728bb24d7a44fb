WITH {{shown}}
SELECT row_number() OVER (ORDER BY {{station_order}})::INT AS station_pos, station AS name,
       strftime(max(event_at), '%Y-%m-%d %H:%M') AS received, {{nested_trains}} AS arrivals
FROM shown
GROUP BY station
