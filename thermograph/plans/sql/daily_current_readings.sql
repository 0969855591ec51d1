WITH {{readings}}
SELECT station_id, date, tlmax, tlmin, tl_mittel, delivery_id, fetched_at FROM current_readings
