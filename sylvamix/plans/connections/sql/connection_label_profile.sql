-- datasets: connections
SELECT label, pos, count(*) AS n, avg(value) AS mean,
       CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 0 END AS stddev,
       coalesce((avg(value) - overall_mean) / nullif(overall_stddev, 0), 0) AS mean_z
FROM feature_values JOIN feature_scales USING (pos)
GROUP BY label, pos, overall_mean, overall_stddev
