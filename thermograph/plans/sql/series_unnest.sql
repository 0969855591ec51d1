WITH {{responses}},
codes AS (
    SELECT fetch_id, timestamps, unnest(codes) AS code, params FROM classified WHERE decoded
),
arrays AS (
    SELECT fetch_id, timestamps, code, CAST(json_extract(json_extract(params, code), '$.data') AS DOUBLE[]) AS data FROM codes
),
positions AS (
    SELECT fetch_id, timestamps, code, data, unnest(generate_series(1, len(data))) AS i FROM arrays
)
SELECT fetch_id, code, CAST(i - 1 AS INTEGER) AS pos, timestamps[i] AS ts, data[i] AS value FROM positions
