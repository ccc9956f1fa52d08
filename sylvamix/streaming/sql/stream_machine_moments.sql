-- datasets: readings
SELECT machine_id, status_group, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY machine_id) AS weight,
       avg(value) AS mean, var_pop(value) AS variance
FROM (SELECT DISTINCT * FROM usable_readings)
WHERE machine_id IS NOT NULL
GROUP BY machine_id, status_group
