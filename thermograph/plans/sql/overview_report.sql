WITH {{readings}}, {{catalog}}, {{view}}
SELECT 'Aigen im Ennstal' AS town,
       (SELECT list({'name': name, 'lat': latitude, 'lon': longitude} ORDER BY name, id) FROM view_stations) AS towns,
       (SELECT list({'name': name, 'delta_temp': delta_temp} ORDER BY position) FROM ranking) AS scroll_list,
       (SELECT round_even(avg(delta_temp), 2) + 0.0 FROM station_deltas) AS national_average
