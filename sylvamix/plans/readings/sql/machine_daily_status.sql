-- datasets: readings
SELECT machine_id, CAST(measured_at AS DATE) AS clock_day, count(*) AS n,
       avg(status_group) AS failed_share,
       avg(value) FILTER (status_group = 0) AS passed_mean,
       stddev_pop(value) FILTER (status_group = 0) AS passed_stddev
FROM (SELECT DISTINCT * FROM usable_readings)
WHERE machine_id IS NOT NULL AND measured_at IS NOT NULL
GROUP BY machine_id, clock_day
