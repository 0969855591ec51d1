WITH {{catalog}}
SELECT page_id, pos, int_id AS id, name FROM latest_entries WHERE int_id IS DISTINCT FROM 37
