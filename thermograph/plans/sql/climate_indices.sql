WITH {{readings}},
days AS (
    SELECT station_id AS id, year(date) AS year, date, tl_mittel,
           CASE WHEN NOT isnan(tlmax) THEN tlmax END AS tlmax, CASE WHEN NOT isnan(tlmin) THEN tlmin END AS tlmin
    FROM current_readings
),
-- Every date is tried as the first of six.
series AS (
    SELECT *, count(*) FILTER (tl_mittel > 5) OVER six = 6 AS warm, count(*) FILTER (tl_mittel < 5) OVER six = 6 AS cold
    FROM days
    WINDOW six AS (PARTITION BY id, year ORDER BY date RANGE BETWEEN CURRENT ROW AND INTERVAL 5 DAYS FOLLOWING)
),
started AS (
    SELECT *, min(date) FILTER (warm) OVER (PARTITION BY id, year) AS season_start FROM series
)
SELECT id, year, count(tl_mittel) AS days,
       CASE WHEN count(tlmax) > 0 THEN count(*) FILTER (tlmax >= 25) END AS summer_days,
       CASE WHEN count(tlmax) > 0 THEN count(*) FILTER (tlmax >= 30) END AS hot_days,
       CASE WHEN count(tlmax) > 0 THEN count(*) FILTER (tlmax < 0) END AS ice_days,
       CASE WHEN count(tlmin) > 0 THEN count(*) FILTER (tlmin < 0) END AS frost_days,
       CASE WHEN count(tlmin) > 0 THEN count(*) FILTER (tlmin >= 20) END AS tropical_nights,
       season_start,
       CASE WHEN season_start IS NOT NULL THEN coalesce(
           min(date) FILTER (cold AND date > season_start AND month(date) >= 7) - 1, make_date(year, 12, 31)) END AS season_end
FROM started GROUP BY id, year, season_start
HAVING count(coalesce(tlmax, tlmin, tl_mittel)) > 0
