WITH {{readings}}
SELECT id AS station_id, date, CAST(year(date) AS BIGINT) AS year FROM measurements
