WITH {{responses}}
SELECT fetch_id, id, date, tlmax, tlmin, tl_mittel FROM good_rows
