WITH {{readings}}, {{catalog}}, {{view}}
SELECT id, post2000_temp FROM summary
