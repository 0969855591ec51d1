WITH {{readings}}, {{catalog}}, {{view}}
SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position, name, latitude AS lat, longitude AS lon
FROM view_stations
