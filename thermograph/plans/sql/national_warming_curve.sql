WITH {{responses}}, {{catalog}}, {{loaded}},
baselines AS (
    SELECT id, avg(tl_mittel) AS baseline FROM loaded
    WHERE date > DATE '1950-01-01' AND date < DATE '1970-01-01' GROUP BY id
),
cells AS (
    SELECT year, floor(latitude / 0.5) AS cell_row, floor(longitude / 0.5) AS cell_column,
           avg(tl_mittel - baseline) AS anomaly, count(*) AS stations
    FROM loaded_years JOIN baselines USING (id) JOIN earliest_clean_stations USING (id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
),
years AS (
    SELECT year, CAST(sum(stations) AS BIGINT) AS stations, count(*) AS cells,
           sum(anomaly * cos(radians(cell_row * 0.5 + 0.25))) / sum(cos(radians(cell_row * 0.5 + 0.25))) AS anomaly
    FROM cells GROUP BY year
)
SELECT year, stations, cells, round(anomaly, 2) + 0.0 AS anomaly,
       round(avg(anomaly) OVER (ORDER BY year ROWS 9 PRECEDING), 2) + 0.0 AS rolling_anomaly_10y
FROM years
