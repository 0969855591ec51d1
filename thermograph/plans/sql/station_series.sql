WITH {{readings}}, {{catalog}}, {{view}}
SELECT id, labels, smoothed_data FROM details
