-- Current daily readings: per (station_id, date) the latest delivery wins, NaN means become null;
-- measurements are the readings that carry a mean temperature.
current_readings AS (
    SELECT station_id, date, tlmax, tlmin,
           CASE WHEN isnan(tl_mittel) THEN NULL ELSE tl_mittel END AS tl_mittel,
           delivery_id, fetched_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, date
                                     ORDER BY fetched_at DESC, delivery_id DESC) AS rn
        FROM observations
    ) AS ranked
    WHERE rn = 1
),
measurements AS (
    SELECT station_id AS id, date, tlmax, tlmin, tl_mittel
    FROM current_readings
    WHERE tl_mittel IS NOT NULL
)
