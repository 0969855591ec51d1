-- Yearly statistics, station summary and the per-station-year view over them.
yearly AS (
    SELECT id, CAST(year(date) AS BIGINT) AS year, avg(tl_mittel) AS tl_mittel
    FROM measurements
    GROUP BY id, year(date)
),
yearly_stats AS (
    SELECT id, year, tl_mittel,
           round(avg(tl_mittel) OVER (PARTITION BY id ORDER BY year
                                      ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 2) + 0.0 AS rolling_avg_temp_10y
    FROM yearly
),
summary_means AS (
    SELECT id,
           round(avg(CASE WHEN date > DATE '1950-01-01' AND date < DATE '1970-01-01' THEN tl_mittel END), 2) + 0.0
               AS pre1970_temp,
           round(avg(CASE WHEN date >= DATE '2000-01-01' THEN tl_mittel END), 2) + 0.0 AS post2000_temp
    FROM measurements
    GROUP BY id
),
summary AS (
    SELECT id, pre1970_temp, post2000_temp, round(post2000_temp - pre1970_temp, 2) + 0.0 AS delta_temp
    FROM summary_means
),
station_view AS (
    -- A station appears once per year with measurements; its summary repeats on each of these rows.
    SELECT id, name, latitude, longitude, pre1970_temp, post2000_temp, delta_temp, year, tl_mittel, rolling_avg_temp_10y
    FROM clean_stations JOIN yearly_stats USING (id) JOIN summary USING (id)
),
station_deltas AS (
    SELECT DISTINCT name, delta_temp FROM station_view
),
ranking AS (
    SELECT CAST(row_number() OVER (ORDER BY delta_temp DESC NULLS LAST, name) AS INTEGER) AS position,
           name, delta_temp
    FROM station_deltas
),
view_stations AS (
    SELECT DISTINCT id, name, latitude, longitude FROM station_view
),
names AS (
    SELECT name, max(id) AS id FROM view_stations GROUP BY name
),
resolved AS (
    SELECT r.request_id, coalesce(r.town, 'Aigen im Ennstal') AS town, CAST(coalesce(n.id, 105) AS INTEGER) AS id
    FROM town_requests r
    LEFT JOIN names n ON coalesce(r.town, 'Aigen im Ennstal') = n.name
),
details AS (
    SELECT id, max(pre1970_temp) AS pre1970_temp, max(post2000_temp) AS post2000_temp,
           max(delta_temp) AS delta_temp,
           list(year ORDER BY year) AS labels,
           list(rolling_avg_temp_10y ORDER BY year) AS smoothed_data
    FROM station_view
    GROUP BY id
),
detail AS (
    SELECT r.request_id, r.town, r.id, d.pre1970_temp AS pre_industrial, d.post2000_temp AS modern_avg,
           d.delta_temp AS delta, d.labels, d.smoothed_data
    FROM resolved r
    LEFT JOIN details d ON r.id = d.id
)
