WITH {{readings}}, {{catalog}}, {{view}}
SELECT id, pre1970_temp FROM summary
