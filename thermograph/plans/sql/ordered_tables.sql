WITH {{readings}}, {{catalog}}, {{view}}
SELECT id, year, tl_mittel, rolling_avg_temp_10y FROM yearly_stats
