WITH {{catalog}}
SELECT id, name, state, latitude, longitude, altitude, valid_from, valid_to FROM clean_stations
