WITH {{readings}}, {{catalog}}, {{view}}
SELECT position, name, delta_temp FROM ranking
