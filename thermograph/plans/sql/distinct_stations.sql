WITH {{readings}}, {{catalog}}, {{view}}
SELECT id, name, latitude, longitude FROM view_stations
