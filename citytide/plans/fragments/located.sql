located AS (
    SELECT lon, lat, min(code) AS code
    FROM (
        SELECT lon, lat, code
        FROM places JOIN edges ON lat >= least(y1, y2) AND lat < greatest(y1, y2)
        WHERE lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
        GROUP BY lon, lat, code, shape_no
        HAVING count(*) % 2 = 1
    )
    GROUP BY lon, lat
)
