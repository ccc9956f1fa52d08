-- datasets: connections
SELECT DISTINCT sensor_id, captured_at, line, center_id, distance
FROM assigned WHERE set_name = 'watch' AND distance > 10000
