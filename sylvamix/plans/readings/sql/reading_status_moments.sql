-- datasets: readings
SELECT status_group, count(*) AS n, count(*) / sum(count(*)) OVER () AS weight,
       avg(value) AS mean, var_pop(value) AS variance, stddev_pop(value) AS stddev
FROM usable_readings
GROUP BY status_group
