WITH {{readings}}, {{catalog}}, {{view}},
points AS (
    SELECT request_id, pre_industrial, modern_avg, labels, smoothed_data,
           unnest(generate_series(1, len(labels))) AS i
    FROM detail WHERE labels IS NOT NULL
)
SELECT request_id, 'rolling_mean' AS series, labels[i] AS year, smoothed_data[i] AS value FROM points
UNION ALL
SELECT request_id, 'baseline_mean', labels[i], pre_industrial FROM points
UNION ALL
SELECT request_id, 'recent_mean', labels[i], modern_avg FROM points
