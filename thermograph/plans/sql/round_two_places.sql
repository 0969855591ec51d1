WITH {{readings}}, {{catalog}}, {{view}}
SELECT id, year, tl_mittel, round(tl_mittel, 2) + 0.0 AS half_away, round_even(tl_mittel, 2) + 0.0 AS half_even
FROM yearly
