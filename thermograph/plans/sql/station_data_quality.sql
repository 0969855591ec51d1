WITH {{readings}},
per_station_rows AS (
    SELECT station_id, count(*) AS rows, count(*) FILTER (WHERE isnan(tl_mittel)) AS nan_rows
    FROM observations GROUP BY station_id
),
per_day AS (
    SELECT station_id, date, count(DISTINCT delivery_id) AS deliveries FROM observations GROUP BY station_id, date
),
per_station_days AS (
    SELECT c.station_id, count(*) AS days,
           count(*) FILTER (WHERE c.tl_mittel IS NULL) AS missing_mean_days,
           count(*) FILTER (WHERE d.deliveries > 1) AS redelivered_days
    FROM current_readings c JOIN per_day d ON c.station_id = d.station_id AND c.date = d.date
    GROUP BY c.station_id
)
SELECT r.station_id, r.rows, r.nan_rows, d.days, d.missing_mean_days, d.redelivered_days,
       d.missing_mean_days / d.days AS missing_share
FROM per_station_rows r JOIN per_station_days d ON r.station_id = d.station_id
