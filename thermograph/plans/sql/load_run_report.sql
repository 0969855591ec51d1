WITH {{responses}},
per_fetch AS (
    SELECT fetch_id, station_id, CAST(requested_at AS DATE) AS run_date, reason IS NULL AS good,
           CASE WHEN reason IS NULL THEN len(list_filter(tl_mittel_data, lambda v: v IS NOT NULL)) ELSE 0 END AS n_rows
    FROM classified
)
SELECT run_date, count(*) AS requests, count(DISTINCT station_id) AS stations,
       count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE NOT good) AS failed,
       CAST(sum(n_rows) AS BIGINT) AS rows
FROM per_fetch GROUP BY run_date
