-- datasets: readings
SELECT date_trunc('hour', received_at) AS hour_start, component_id, count(*) AS n,
       count(*) FILTER (failed) AS n_failed, avg(log_density) AS mean_log_density
FROM scored_readings
GROUP BY hour_start, component_id
