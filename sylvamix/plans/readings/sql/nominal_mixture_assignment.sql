-- datasets: readings
SELECT reading_id, component_id, probability, log_density FROM scored_readings
