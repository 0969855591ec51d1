-- What an incremental load leaves: the earliest snapshot's stations, each with its first answer that gives rows.
first_answers AS (
    SELECT station_id, arg_min(fetch_id, (requested_at, fetch_id)) AS fetch_id
    FROM classified
    WHERE reason IS NULL AND fetch_id IN (SELECT fetch_id FROM good_rows)
      AND station_id IN (SELECT id FROM earliest_clean_stations)
    GROUP BY station_id
),
loaded AS (
    SELECT id, date, tl_mittel FROM good_rows WHERE fetch_id IN (SELECT fetch_id FROM first_answers)
),
loaded_years AS (
    SELECT id, CAST(year(date) AS BIGINT) AS year, avg(tl_mittel) AS tl_mittel FROM loaded GROUP BY ALL
)
