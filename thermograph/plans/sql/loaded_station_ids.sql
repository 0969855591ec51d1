WITH {{readings}}
SELECT DISTINCT id FROM measurements
