-- Catalogue entries of every page in document position, and the clean stations of the latest snapshot.
catalog_arrays AS (
    SELECT page_id, listed_at, page_no, json_extract(body, '$.stations[*]') AS arr
    FROM catalog_pages
),
catalog_positions AS (
    SELECT page_id, listed_at, page_no, arr, unnest(generate_series(1, len(arr))) AS i
    FROM catalog_arrays
),
catalog_entries AS (
    SELECT page_id, listed_at, page_no, CAST(i - 1 AS INTEGER) AS pos,
           arr[i]->>'id' AS id, arr[i]->>'name' AS name, arr[i]->>'state' AS state,
           CAST(arr[i]->>'lat' AS DOUBLE) AS lat, CAST(arr[i]->>'lon' AS DOUBLE) AS lon,
           CAST(arr[i]->>'altitude' AS DOUBLE) AS altitude,
           arr[i]->>'valid_from' AS valid_from, arr[i]->>'valid_to' AS valid_to
    FROM catalog_positions
),
dated_entries AS (
    SELECT page_id, listed_at, page_no, pos, id, name, state, lat, lon, altitude,
           CASE WHEN regexp_full_match(substr(valid_from, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(valid_from, 1, 10) AS DATE) END AS valid_from,
           CASE WHEN regexp_full_match(substr(valid_to, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(valid_to, 1, 10) AS DATE) END AS valid_to,
           CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS INTEGER) END AS int_id
    FROM catalog_entries
),
latest_entries AS (
    SELECT * FROM dated_entries
    WHERE listed_at = (SELECT max(listed_at) FROM catalog_pages)
),
covered_entries AS (
    SELECT * FROM latest_entries
    WHERE year(valid_from) < 1950 AND year(valid_to) > 2040
),
first_per_name AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY page_no, pos) AS rn
        FROM covered_entries
    ) AS ranked
    WHERE rn = 1
),
clean_stations AS (
    SELECT int_id AS id, name, state, lat AS latitude, lon AS longitude, altitude, valid_from, valid_to
    FROM first_per_name
    WHERE int_id IS DISTINCT FROM 37
),
earliest_first_per_name AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY page_no, pos) AS rn
        FROM dated_entries
        WHERE listed_at = (SELECT min(listed_at) FROM catalog_pages)
          AND year(valid_from) < 1950 AND year(valid_to) > 2040
    ) AS ranked
    WHERE rn = 1
),
earliest_clean_stations AS (
    SELECT int_id AS id, name, state, lat AS latitude, lon AS longitude, altitude, valid_from, valid_to
    FROM earliest_first_per_name
    WHERE int_id IS DISTINCT FROM 37
)
