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
means AS (
    SELECT id,
           round(avg(CASE WHEN date > DATE '1950-01-01' AND date < DATE '1970-01-01' THEN tl_mittel END), 2) + 0.0
               AS pre1970_temp,
           round(avg(CASE WHEN date >= DATE '2000-01-01' THEN tl_mittel END), 2) + 0.0 AS post2000_temp
    FROM loaded GROUP BY id
)
SELECT id, pre1970_temp, post2000_temp, round(post2000_temp - pre1970_temp, 2) + 0.0 AS delta_temp FROM means
