WITH {{responses}}, {{catalog}}, {{loaded}}, {{breaks}},
jumps AS (
    SELECT id, break_year, shift FROM breaks WHERE t_max > 9
),
adjusted_rows AS (
    SELECT id, date, break_year, tl_mittel,
           tl_mittel + CASE WHEN year(date) < break_year THEN shift ELSE 0 END AS adjusted
    FROM loaded LEFT JOIN jumps USING (id)
),
means AS (
    SELECT id, any_value(break_year) AS break_year,
           round(avg(tl_mittel) FILTER (date > DATE '1950-01-01' AND date < DATE '1970-01-01'), 2) AS before,
           round(avg(tl_mittel) FILTER (date >= DATE '2000-01-01'), 2) AS since,
           round(avg(adjusted) FILTER (date > DATE '1950-01-01' AND date < DATE '1970-01-01'), 2) AS adjusted_before,
           round(avg(adjusted) FILTER (date >= DATE '2000-01-01'), 2) AS adjusted_since
    FROM adjusted_rows GROUP BY id
)
SELECT id, break_year, round(since - before, 2) + 0.0 AS delta_temp,
       round(adjusted_since - adjusted_before, 2) + 0.0 AS adjusted_delta_temp
FROM means
