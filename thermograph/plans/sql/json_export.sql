WITH {{readings}}, {{catalog}}, {{view}}
SELECT position, json_object('name', name, 'delta_temp', delta_temp) AS json FROM ranking
