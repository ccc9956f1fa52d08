-- datasets: connections
SELECT pos, count(*) AS n, sum(value) AS total, sum(value * value) AS total_squares,
       overall_mean AS mean, overall_stddev AS stddev
FROM feature_values JOIN feature_scales USING (pos)
GROUP BY pos, overall_mean, overall_stddev
