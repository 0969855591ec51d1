WITH {{readings}}, {{catalog}}, {{view}}
SELECT id, pre1970_temp, post2000_temp, delta_temp FROM summary
