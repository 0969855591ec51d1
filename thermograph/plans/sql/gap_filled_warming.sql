WITH {{readings}}, {{catalog}},
placed AS (
    SELECT id, latitude, longitude FROM clean_stations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND id IN (SELECT id FROM measurements)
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
own AS (
    SELECT id, date, tl_mittel AS t FROM measurements WHERE id IN (SELECT id FROM placed)
),
offsets AS (
    SELECT n.id, n.neighbour, month(a.date) AS month, avg(a.t - b.t) AS shift
    FROM nearest AS n JOIN own AS a ON a.id = n.id JOIN own AS b ON b.id = n.neighbour AND b.date = a.date GROUP BY ALL
),
days AS (
    SELECT DISTINCT date FROM own WHERE date > DATE '1950-01-01' AND date < DATE '1970-01-01' OR date >= DATE '2000-01-01'
),
estimates AS (
    SELECT o.id, b.date, avg(b.t + o.shift) AS t
    FROM offsets AS o JOIN own AS b ON b.id = o.neighbour AND month(b.date) = o.month GROUP BY ALL
),
filled AS (
    SELECT placed.id, days.date, own.t AS measured, CASE WHEN own.t IS NULL THEN estimates.t END AS estimated
    FROM placed CROSS JOIN days LEFT JOIN own ON own.id = placed.id AND own.date = days.date
    LEFT JOIN estimates ON estimates.id = placed.id AND estimates.date = days.date
),
counted AS (
    SELECT id, count(measured) AS measured, count(estimated) AS estimated, count(*) - count(measured) - count(estimated) AS missing,
           round(avg(filled.measured) FILTER (date < DATE '1970-01-01'), 2) AS before,
           round(avg(filled.measured) FILTER (date >= DATE '2000-01-01'), 2) AS since,
           round(avg(coalesce(filled.measured, filled.estimated)) FILTER (date < DATE '1970-01-01'), 2) AS filled_before,
           round(avg(coalesce(filled.measured, filled.estimated)) FILTER (date >= DATE '2000-01-01'), 2) AS filled_since
    FROM filled GROUP BY id
)
SELECT id, measured, estimated, missing, round(since - before, 2) + 0.0 AS delta_temp,
       round(filled_since - filled_before, 2) + 0.0 AS filled_delta_temp
FROM counted
