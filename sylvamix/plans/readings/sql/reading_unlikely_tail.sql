-- datasets: readings
SELECT reading_id, machine_id, value, log_density
FROM scored_readings
QUALIFY row_number() OVER (ORDER BY round(log_density, 9), reading_id)
     <= ceil(count(*) OVER () / 100)
