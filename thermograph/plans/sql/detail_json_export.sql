WITH {{readings}}, {{catalog}}, {{view}}
SELECT request_id, json_object('town', town, 'pre_industrial', pre_industrial, 'modern_avg', modern_avg,
                               'delta', delta, 'labels', labels, 'smoothed_data', smoothed_data) AS json
FROM detail
