WITH {{kept_readings}},
spans AS (
    SELECT *, least(lead(event_at) OVER (PARTITION BY lot_id ORDER BY event_at), event_at + INTERVAL 90 MINUTE) AS until
    FROM kept_readings
),
pieces AS (
    SELECT *, epoch_us(least(until, hour_at + INTERVAL 1 HOUR)) - epoch_us(greatest(event_at, hour_at)) AS held
    FROM (SELECT *, unnest(range(date_trunc('hour', event_at), until, INTERVAL 1 HOUR)) AS hour_at FROM spans)
)
SELECT lot_id, hour_at, sum(held) / 1e6 AS covered_s, sum(held * (parked_cars / total_spaces)) / sum(held) AS occupancy
FROM pieces
GROUP BY ALL
