-- Landed responses: one row per fetch_id, parsed, with the first failure reason (null when good).
unique_responses AS (
    SELECT DISTINCT * FROM api_responses
),
parsed_responses AS (
    SELECT fetch_id, station_id, requested_at, status, body,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM unique_responses
),
response_parts AS (
    SELECT fetch_id, station_id, requested_at, status, body, doc,
           CASE WHEN json_type(json_extract(doc, '$.features')) = 'ARRAY' THEN json_array_length(json_extract(doc, '$.features')) ELSE 0 END
               AS n_features,
           json_extract_string(doc, '$.features[0].properties.station') AS station,
           json_extract(doc, '$.features[0].properties.parameters') AS params,
           CASE WHEN json_type(json_extract(doc, '$.timestamps')) = 'ARRAY'
                THEN json_extract_string(doc, '$.timestamps[*]') END AS timestamps
    FROM parsed_responses
),
response_codes AS (
    SELECT *,
           CASE WHEN json_type(params) = 'OBJECT' THEN json_keys(params) END AS codes,
           CASE WHEN regexp_full_match(station, '[+-]?[0-9]+') THEN try_cast(station AS INTEGER) END AS id
    FROM response_parts
),
response_arrays AS (
    SELECT *,
           CAST(json_extract(json_extract(params, list_filter(codes, lambda k: lower(k) = 'tlmax')[1]), '$.data') AS DOUBLE[])
               AS tlmax_data,
           CAST(json_extract(json_extract(params, list_filter(codes, lambda k: lower(k) = 'tlmin')[1]), '$.data') AS DOUBLE[])
               AS tlmin_data,
           CAST(json_extract(json_extract(params, list_filter(codes, lambda k: lower(k) = 'tl_mittel')[1]), '$.data') AS DOUBLE[])
               AS tl_mittel_data
    FROM response_codes
),
classified AS (
    SELECT *,
           status = 200 AND doc IS NOT NULL AND n_features > 0 AS decoded,
           CASE
               WHEN status IS NULL THEN 'transport'
               WHEN status <> 200 THEN 'http_status'
               WHEN doc IS NULL THEN 'bad_json'
               WHEN n_features < 1 THEN 'no_features'
               WHEN id IS NULL THEN 'bad_station'
               WHEN timestamps IS NULL
                    OR list_bool_or(list_transform(timestamps, lambda t:
                           NOT coalesce(regexp_full_match(substr(t, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                        AND try_cast(substr(t, 1, 10) AS DATE) IS NOT NULL, false)))
                   THEN 'bad_timestamp'
               WHEN codes IS NULL
                    OR NOT list_contains(list_transform(codes, lambda k: lower(k)), 'tlmax')
                    OR NOT list_contains(list_transform(codes, lambda k: lower(k)), 'tlmin')
                    OR NOT list_contains(list_transform(codes, lambda k: lower(k)), 'tl_mittel')
                    OR len(list_distinct(list_transform(codes, lambda k: lower(k)))) <> len(codes)
                   THEN 'missing_parameter'
               WHEN coalesce(len(tlmax_data) <> len(timestamps), true)
                    OR coalesce(len(tlmin_data) <> len(timestamps), true)
                    OR coalesce(len(tl_mittel_data) <> len(timestamps), true)
                   THEN 'length_mismatch'
           END AS reason
    FROM response_arrays
),
good_positions AS (
    SELECT fetch_id, id, requested_at, timestamps, tlmax_data, tlmin_data, tl_mittel_data,
           unnest(generate_series(1, len(timestamps))) AS i
    FROM classified
    WHERE reason IS NULL
),
good_rows AS (
    SELECT fetch_id, id, requested_at, CAST(substr(timestamps[i], 1, 10) AS DATE) AS date,
           tlmax_data[i] AS tlmax, tlmin_data[i] AS tlmin, tl_mittel_data[i] AS tl_mittel
    FROM good_positions
    WHERE tl_mittel_data[i] IS NOT NULL
)
