WITH {{catalog}}
SELECT page_id, listed_at, page_no, pos, id, name, state, lat, lon, altitude, valid_from, valid_to
FROM catalog_entries
