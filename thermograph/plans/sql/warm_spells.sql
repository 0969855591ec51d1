WITH {{readings}},
days AS (
    SELECT station_id AS id, date, month(date) AS month, tlmax FROM current_readings
    WHERE tlmax IS NOT NULL AND NOT isnan(tlmax)
),
baseline AS (
    SELECT * FROM days WHERE date > DATE '1950-01-01' AND date < DATE '1970-01-01'
),
thresholds AS (
    SELECT id, month, min(tlmax) AS threshold FROM (
        SELECT id, month, tlmax, count(*) OVER (PARTITION BY id, month ORDER BY tlmax) AS upto,
               count(*) OVER (PARTITION BY id, month) AS n
        FROM baseline)
    WHERE 10 * upto >= 9 * n GROUP BY ALL
),
warm AS (
    SELECT id, date, tlmax, threshold, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS run
    FROM days JOIN thresholds USING (id, month) WHERE tlmax > threshold
)
SELECT id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, max(tlmax) AS peak,
       avg(tlmax - threshold) AS mean_excess
FROM warm GROUP BY id, run HAVING count(*) >= 6
