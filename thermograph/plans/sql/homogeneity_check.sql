WITH {{responses}}, {{catalog}}, {{loaded}}, {{breaks}}
SELECT id, years, t_max, break_year, shift FROM breaks
