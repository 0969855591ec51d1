WITH {{readings}}, {{catalog}}, {{view}}
SELECT * FROM station_view
