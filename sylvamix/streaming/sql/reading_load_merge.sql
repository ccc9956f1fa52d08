-- datasets: readings
SELECT DISTINCT * FROM usable_readings
