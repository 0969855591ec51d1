WITH {{readings}}, {{catalog}}
SELECT 'TLMAX,TLMIN,TL_MITTEL' AS parameters,
       strftime(DATE '2026-06-20' - INTERVAL 91250 DAY, '%Y-%m-%d') AS start,
       '2026-06-20' AS "end", id AS station_ids
FROM clean_stations WHERE id NOT IN (SELECT id FROM measurements)
