WITH {{responses}},
usable AS (
    SELECT * FROM classified
    WHERE decoded AND codes IS NOT NULL
      AND len(list_distinct(list_transform(codes, lambda k: lower(k)))) = len(codes)
      AND len(tlmax_data) = len(timestamps) AND len(tlmin_data) = len(timestamps)
      AND len(tl_mittel_data) = len(timestamps)
),
positions AS (
    SELECT *, unnest(generate_series(1, len(timestamps))) AS i FROM usable
)
SELECT fetch_id, CAST(i - 1 AS INTEGER) AS pos, timestamps[i] AS ts,
       tlmax_data[i] AS tlmax, tlmin_data[i] AS tlmin, tl_mittel_data[i] AS tl_mittel
FROM positions
