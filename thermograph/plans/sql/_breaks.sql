-- Each station's strongest jump since 1950 against its five nearest neighbours, every pair of stations compared.
placed AS (
    SELECT id, latitude, longitude FROM earliest_clean_stations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND id IN (SELECT id FROM loaded_years WHERE year >= 1950)
),
anomalies AS (
    SELECT id, year, tl_mittel - avg(tl_mittel) OVER (PARTITION BY id) AS anomaly
    FROM loaded_years SEMI JOIN placed USING (id) WHERE year >= 1950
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
differences AS (
    SELECT own.id, own.year, any_value(own.anomaly) - avg(other.anomaly) AS d
    FROM anomalies AS own JOIN nearest ON own.id = nearest.id
    JOIN anomalies AS other ON other.id = nearest.neighbour AND other.year = own.year
    GROUP BY own.id, own.year
),
scaled AS (
    SELECT id, year, d, max(d) OVER station - min(d) OVER station AS spread,
           (d - avg(d) OVER station) / nullif(stddev_samp(d) OVER station, 0) AS z
    FROM differences WINDOW station AS (PARTITION BY id)
),
splits AS (
    SELECT late.id, late.year, count(*) FILTER (s.year < late.year) AS k, count(*) AS n,
           avg(s.z) FILTER (s.year < late.year) AS z_before, avg(s.z) FILTER (s.year >= late.year) AS z_after,
           avg(s.d) FILTER (s.year >= late.year) - avg(s.d) FILTER (s.year < late.year) AS shift
    FROM scaled AS late JOIN scaled AS s USING (id)
    WHERE late.spread > 1e-9
    GROUP BY late.id, late.year
),
tested AS (
    SELECT *, k * z_before ** 2 + (n - k) * z_after ** 2 AS t FROM splits WHERE k > 0
),
strongest AS (
    SELECT id, max(t) OVER (PARTITION BY id) AS t_max, year AS break_year, shift FROM tested
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(t, 9) DESC, year) = 1
),
breaks AS (
    SELECT id, years, t_max, break_year, shift
    FROM (SELECT id, count(*) AS years FROM differences GROUP BY id) LEFT JOIN strongest USING (id)
)
