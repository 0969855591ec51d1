WITH {{readings}}, {{catalog}}, {{view}}
SELECT id, year, tl_mittel FROM yearly
