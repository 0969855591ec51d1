WITH {{responses}}, {{catalog}},
winners AS (
    SELECT fetch_id FROM (
        SELECT fetch_id, row_number() OVER (PARTITION BY station_id ORDER BY requested_at, fetch_id) AS rn
        FROM classified
        WHERE reason IS NULL
          AND station_id IN (SELECT id FROM earliest_clean_stations)
          AND fetch_id IN (SELECT fetch_id FROM good_rows)
    ) AS ranked
    WHERE rn = 1
),
loaded AS (
    SELECT id, date, tl_mittel FROM good_rows WHERE fetch_id IN (SELECT fetch_id FROM winners)
),
yearly AS (
    SELECT id, CAST(year(date) AS BIGINT) AS year, avg(tl_mittel) AS tl_mittel FROM loaded GROUP BY id, year(date)
)
SELECT id, year, tl_mittel,
       round(avg(tl_mittel) OVER (PARTITION BY id ORDER BY year ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 2) + 0.0
           AS rolling_avg_temp_10y
FROM yearly
