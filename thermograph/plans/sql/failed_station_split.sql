WITH {{responses}}
SELECT fetch_id, station_id, reason FROM classified WHERE reason IS NOT NULL
