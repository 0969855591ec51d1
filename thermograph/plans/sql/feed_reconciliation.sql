WITH {{responses}}, {{catalog}}, {{readings}},
last_answers AS (
    SELECT station_id, arg_max(fetch_id, (requested_at, fetch_id)) AS fetch_id
    FROM classified
    WHERE reason IS NULL AND fetch_id IN (SELECT fetch_id FROM good_rows)
      AND station_id IN (SELECT id FROM clean_stations)
    GROUP BY station_id
),
yearly AS (
    SELECT id, year(date) AS year, avg(tl_mittel) AS yearly_feed FROM good_rows
    WHERE fetch_id IN (SELECT fetch_id FROM last_answers) GROUP BY ALL
),
daily AS (
    SELECT id, year(date) AS year, avg(tl_mittel) AS daily_feed, count(*) AS days FROM measurements GROUP BY ALL
)
SELECT CAST(id AS BIGINT) AS id, CAST(year AS BIGINT) AS year, yearly_feed, daily_feed, coalesce(days, 0) AS days,
       coalesce(days, 0) / dayofyear(make_date(year, 12, 31)) AS coverage,
       round(daily_feed - yearly_feed, 2) + 0.0 AS difference
FROM yearly FULL JOIN daily USING (id, year)
WHERE id IN (SELECT id FROM clean_stations)
