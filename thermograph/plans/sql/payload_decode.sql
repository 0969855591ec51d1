WITH {{responses}}
SELECT fetch_id, station, timestamps,
       map_from_entries(list_transform(codes, lambda k: {'k': k, 'v': CAST(json_extract(json_extract(params, k), '$.data') AS DOUBLE[])}))
           AS parameters
FROM classified WHERE decoded
