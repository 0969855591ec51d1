WITH {{catalog}}
SELECT page_id, pos, valid_from, valid_to FROM dated_entries
