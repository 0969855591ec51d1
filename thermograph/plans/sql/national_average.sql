WITH {{readings}}, {{catalog}}, {{view}}
SELECT round_even(avg(delta_temp), 2) + 0.0 AS national_average FROM station_deltas
