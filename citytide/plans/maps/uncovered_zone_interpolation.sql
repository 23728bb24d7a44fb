WITH RECURSIVE {{facts}}, {{neighbours}},
slots AS MATERIALIZED (
    SELECT code, hour_of_day, avg(parking) AS observed
    FROM (SELECT code, unnest(range(24))::INT AS hour_of_day FROM zones) LEFT JOIN facts USING (code, hour_of_day)
    GROUP BY ALL
),
sweeps(sweep, code, hour_of_day, occupancy) AS (
    SELECT 0, * FROM slots
    UNION ALL
    SELECT sweep + 1, s.code, s.hour_of_day, coalesce(observed, avg(occupancy))
    FROM sweeps w JOIN neighbours ON a = w.code JOIN slots s ON s.code = b AND s.hour_of_day = w.hour_of_day
    WHERE sweep < 10
    GROUP BY sweep, s.code, s.hour_of_day, observed
)
SELECT code, hour_of_day, observed IS NOT NULL AS is_observed, coalesce(observed, occupancy) AS occupancy
FROM slots LEFT JOIN (SELECT * FROM sweeps WHERE sweep = 10) USING (code, hour_of_day)
