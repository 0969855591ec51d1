WITH {{readings}}, {{catalog}}
SELECT id FROM clean_stations WHERE id NOT IN (SELECT id FROM measurements)
