WITH {{edges}}, places AS (SELECT DISTINCT lon, lat FROM bus_positions), {{located}},
kept AS (
    SELECT * FROM bus_positions JOIN located USING (lon, lat)
    WHERE event_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, event_at ORDER BY lon DESC, lat DESC, congestion DESC NULLS LAST
    ) = 1
),
steps AS (
    SELECT *, lag(code) OVER trip AS from_code, lag(event_at) OVER trip AS left_at
    FROM kept
    WINDOW trip AS (PARTITION BY vehicle_id ORDER BY event_at)
)
SELECT from_code, code AS to_code, hour(event_at)::INT AS hour_of_day, count(*) AS moves,
       count(DISTINCT vehicle_id) AS vehicles, avg(congestion) FILTER (congestion IN (3, 4, 5)) AS mean_congestion
FROM steps
WHERE from_code != code AND event_at <= left_at + INTERVAL 10 MINUTE
GROUP BY ALL
