WITH {{readings}}
SELECT id, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(tl_mittel) AS tl_mittel, count(*) AS days
FROM measurements
GROUP BY id, year(date), month(date)
