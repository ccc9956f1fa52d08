-- datasets: connections
SELECT sensor_id, date_trunc('hour', captured_at) AS hour_start, label, count(*) AS n
FROM connections WHERE captured_at IS NOT NULL
GROUP BY sensor_id, hour_start, label
