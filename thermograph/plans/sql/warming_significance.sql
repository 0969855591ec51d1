WITH {{responses}}, {{catalog}}, {{loaded}},
years AS (
    SELECT id, year, tl_mittel AS t FROM loaded_years WHERE year >= 1950
),
pairs AS (
    SELECT a.id, sum(CASE WHEN abs(b.t - a.t) > 1e-9 THEN sign(b.t - a.t) ELSE 0 END) AS s,
           10 * median((b.t - a.t) / (b.year - a.year)) AS slope
    FROM years AS a JOIN years AS b ON a.id = b.id AND a.year < b.year GROUP BY a.id
),
tied AS (
    SELECT id, count(*) AS t FROM years GROUP BY id, round(t, 6)
),
counted AS (
    SELECT id, CAST(sum(t) AS BIGINT) AS n, sum(t * (t - 1) * (2 * t + 5)) AS ties FROM tied GROUP BY id
),
scored AS (
    SELECT id, n, slope,
           CASE WHEN coalesce(s, 0) = 0 THEN 0 ELSE (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18) END AS z
    FROM counted LEFT JOIN pairs USING (id)
)
SELECT id, n AS years, slope AS slope_per_decade, z,
       CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM scored
