WITH {{readings}}, {{catalog}}, {{view}}
SELECT name, delta_temp FROM station_deltas
