WITH {{catalog}}
SELECT page_id, pos, id, name, valid_from, valid_to FROM covered_entries
