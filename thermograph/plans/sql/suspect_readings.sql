WITH {{readings}}, {{catalog}},
days AS (
    SELECT station_id, date, month(date) AS month, tl_mittel,
           CASE WHEN NOT isnan(tlmax) THEN tlmax END AS tlmax, CASE WHEN NOT isnan(tlmin) THEN tlmin END AS tlmin
    FROM current_readings
),
placed AS (
    SELECT id, latitude, longitude FROM clean_stations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND id IN (SELECT station_id FROM days WHERE tl_mittel IS NOT NULL)
),
distances AS (
    SELECT a.id, b.id AS neighbour,
           round(2 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
               * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))), 12) AS distance
    FROM placed AS a JOIN placed AS b ON a.id <> b.id
),
nearest AS (
    SELECT id, neighbour FROM distances
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) <= 5
),
anomalies AS (
    SELECT station_id AS id, date, month, tl_mittel - median(tl_mittel) OVER (PARTITION BY station_id, month) AS anomaly
    FROM days WHERE tl_mittel IS NOT NULL AND station_id IN (SELECT id FROM placed)
),
differences AS (
    SELECT own.id, own.date, own.month, any_value(own.anomaly) - avg(other.anomaly) AS d
    FROM anomalies AS own JOIN nearest ON own.id = nearest.id
    JOIN anomalies AS other ON other.id = nearest.neighbour AND other.date = own.date
    GROUP BY own.id, own.date, own.month
),
deviations AS (
    SELECT id AS station_id, date, d AS deviation FROM differences
    QUALIFY abs(d) > 5 * median(abs(d)) OVER (PARTITION BY id, month) + 1e-9
),
islands AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id, tl_mittel ORDER BY date) AS INTEGER) AS run FROM days
),
tested AS (
    SELECT station_id, date, coalesce(tlmin > tl_mittel OR tlmin > tlmax OR tl_mittel > tlmax, false) AS disorder,
           tl_mittel IS NOT NULL AND count(*) OVER (PARTITION BY station_id, tl_mittel, run) >= 5 AS frozen
    FROM islands
)
SELECT station_id, date, disorder, frozen, deviation FROM tested LEFT JOIN deviations USING (station_id, date)
WHERE disorder OR frozen OR deviation IS NOT NULL
