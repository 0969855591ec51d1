WITH {{readings}}, {{catalog}}, {{view}}
SELECT request_id, town, id FROM resolved
