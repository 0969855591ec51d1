WITH {{readings}}, {{catalog}}, {{view}}
SELECT id, delta_temp, CASE WHEN delta_temp > 0 THEN 'warming' ELSE 'not_warming' END AS direction FROM details
