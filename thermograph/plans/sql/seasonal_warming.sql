WITH {{readings}},
seasonal AS (
    SELECT id,
           CASE WHEN month(date) IN (12, 1, 2) THEN 'DJF' WHEN month(date) IN (3, 4, 5) THEN 'MAM'
                WHEN month(date) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season,
           date, tl_mittel
    FROM measurements
),
means AS (
    SELECT id, season,
           round(avg(CASE WHEN date > DATE '1950-01-01' AND date < DATE '1970-01-01' THEN tl_mittel END), 2) + 0.0
               AS pre1970_temp,
           round(avg(CASE WHEN date >= DATE '2000-01-01' THEN tl_mittel END), 2) + 0.0 AS post2000_temp
    FROM seasonal GROUP BY id, season
)
SELECT id, season, pre1970_temp, post2000_temp, round(post2000_temp - pre1970_temp, 2) + 0.0 AS delta_temp
FROM means
