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
)
SELECT id, date, tlmax, tlmin, tl_mittel FROM good_rows WHERE fetch_id IN (SELECT fetch_id FROM winners)
