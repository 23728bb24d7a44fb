WITH {{shown}}
SELECT station, count(*) AS trains, strftime(max(event_at), '%Y-%m-%d %H:%M') AS received FROM shown GROUP BY station
