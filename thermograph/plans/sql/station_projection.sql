WITH {{catalog}}
SELECT page_id, pos, int_id AS id, name, state, lat AS latitude, lon AS longitude, altitude, valid_from, valid_to
FROM latest_entries
