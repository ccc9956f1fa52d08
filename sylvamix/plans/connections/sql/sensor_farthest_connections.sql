-- datasets: connections
SELECT sensor_id, CAST(row_number() OVER farthest AS INTEGER) AS place, conn_id, center_id, distance
FROM assigned
WHERE set_name = 'fine' AND sensor_id IS NOT NULL
WINDOW farthest AS (PARTITION BY sensor_id ORDER BY round(distance, 6) DESC, conn_id)
QUALIFY place <= 10
