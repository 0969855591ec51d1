WITH {{responses}},
winners AS (
    SELECT fetch_id FROM (
        SELECT fetch_id, row_number() OVER (PARTITION BY id ORDER BY requested_at, fetch_id) AS rn
        FROM classified
        WHERE reason IS NULL AND fetch_id IN (SELECT fetch_id FROM good_rows)
    ) AS ranked
    WHERE rn = 1
)
SELECT fetch_id, id, date, tlmax, tlmin, tl_mittel FROM good_rows WHERE fetch_id IN (SELECT fetch_id FROM winners)
