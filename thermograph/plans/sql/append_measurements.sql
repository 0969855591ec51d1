WITH {{responses}}
SELECT date, tlmax, tlmin, tl_mittel, id FROM good_rows
