WITH deliveries AS (
    SELECT DISTINCT station_id, date, delivery_id, fetched_at,
           CASE WHEN isnan(tl_mittel) THEN NULL ELSE tl_mittel END AS tl_mittel
    FROM observations
),
steps AS (
    SELECT delivery_id, tl_mittel,
           lag(tl_mittel) OVER (PARTITION BY station_id, date ORDER BY fetched_at, delivery_id) AS previous,
           row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at, delivery_id) AS nth,
           row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, delivery_id DESC) AS from_latest
    FROM deliveries
)
SELECT delivery_id, count(*) AS days,
       count(*) FILTER (WHERE nth = 1) AS new_days,
       count(*) FILTER (WHERE nth > 1 AND tl_mittel IS DISTINCT FROM previous) AS revised_days,
       count(*) FILTER (WHERE from_latest = 1) AS won_days,
       avg(abs(tl_mittel - previous)) FILTER (WHERE nth > 1 AND tl_mittel IS DISTINCT FROM previous)
           AS mean_abs_revision
FROM steps
GROUP BY delivery_id
