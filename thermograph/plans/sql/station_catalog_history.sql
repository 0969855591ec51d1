WITH {{catalog}},
snapshots AS (
    SELECT listed_at, row_number() OVER (ORDER BY listed_at) AS number, lead(listed_at) OVER (ORDER BY listed_at) AS next_at
    FROM (SELECT DISTINCT listed_at FROM catalog_pages)
),
listed AS (
    SELECT int_id AS id, name, state, lat AS latitude, lon AS longitude, altitude, valid_from, valid_to, number, listed_at, next_at
    FROM dated_entries JOIN snapshots USING (listed_at)
    WHERE int_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listed_at, int_id ORDER BY valid_to DESC NULLS LAST, page_no, pos) = 1
),
islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY id, name, state, latitude, longitude, altitude, valid_from, valid_to
                                          ORDER BY number) AS island
    FROM listed
)
SELECT id, name, state, latitude, longitude, altitude, valid_from, valid_to, min(listed_at) AS seen_from,
       CASE WHEN max(number) < (SELECT max(number) FROM snapshots) THEN max(next_at) END AS seen_until
FROM islands GROUP BY id, name, state, latitude, longitude, altitude, valid_from, valid_to, island
