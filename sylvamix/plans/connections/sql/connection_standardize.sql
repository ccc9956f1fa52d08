-- datasets: connections
SELECT conn_id, pos, coalesce((value - overall_mean) / nullif(overall_stddev, 0), 0) AS z
FROM feature_values JOIN feature_scales USING (pos)
