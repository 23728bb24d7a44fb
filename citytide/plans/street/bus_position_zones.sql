WITH {{edges}}, places AS (SELECT DISTINCT lon, lat FROM bus_positions), {{located}}
SELECT * FROM bus_positions LEFT JOIN located USING (lon, lat)
