WITH {{readings}}, {{catalog}}, {{view}}
SELECT name, delta_temp, CASE WHEN delta_temp < 1 THEN 'low' ELSE 'high' END AS band FROM ranking
