WITH {{catalog}}
SELECT count(*) AS station_count FROM clean_stations
