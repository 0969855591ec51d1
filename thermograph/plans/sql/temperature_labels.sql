WITH {{readings}}, {{catalog}}, {{view}}
SELECT name, CAST(delta_temp AS VARCHAR) || '°C' AS value_label,
       'Δ = ' || CAST(delta_temp AS VARCHAR) || '°C' AS delta_label
FROM ranking
