WITH {{readings}}, {{catalog}}, {{view}}
SELECT position, name, delta_temp, CASE WHEN delta_temp < 1 THEN 'low' ELSE 'high' END AS band,
       CAST(delta_temp AS VARCHAR) || '°C' AS value_label
FROM ranking
