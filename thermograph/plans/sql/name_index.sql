WITH {{readings}}, {{catalog}}, {{view}}
SELECT name, id FROM names
