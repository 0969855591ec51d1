WITH {{catalog}}
SELECT name, page_id, pos, id FROM first_per_name
