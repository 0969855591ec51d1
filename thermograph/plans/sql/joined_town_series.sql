WITH {{responses}}, {{catalog}},
winners AS (
    SELECT fetch_id FROM classified
    WHERE reason IS NULL AND fetch_id IN (SELECT fetch_id FROM good_rows)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at, fetch_id) = 1
),
years AS (
    SELECT id, CAST(year(date) AS BIGINT) AS year, avg(tl_mittel) AS t FROM good_rows
    WHERE fetch_id IN (SELECT fetch_id FROM winners) GROUP BY ALL HAVING avg(tl_mittel) IS NOT NULL
),
towns AS (
    SELECT DISTINCT nfc_normalize(name) AS name, int_id AS id FROM latest_entries WHERE name IS NOT NULL AND int_id IS NOT NULL
),
leads AS (
    SELECT name, id AS lead_id FROM towns JOIN (SELECT id, max(year) AS last, count(*) AS n FROM years GROUP BY id) USING (id)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY last DESC, n DESC, id) = 1
),
own AS (
    SELECT name, year, t FROM leads JOIN years ON id = lead_id
),
offsets AS (
    SELECT towns.name, towns.id, avg(own.t - years.t) AS shift
    FROM towns JOIN years USING (id) JOIN own ON own.name = towns.name AND own.year = years.year GROUP BY ALL
),
others AS (
    SELECT name, year, avg(t + shift) AS t FROM offsets JOIN years USING (id) GROUP BY ALL
)
SELECT name, year, lead_id, coalesce(own.t, others.t) AS tl_mittel, own.t IS NULL AS joined
FROM others FULL JOIN own USING (name, year) JOIN leads USING (name)
