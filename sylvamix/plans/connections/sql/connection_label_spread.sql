-- datasets: connections
WITH offsets AS (
  SELECT conn_id, label,
         (value - avg(value) OVER (PARTITION BY label, pos)) / nullif(overall_stddev, 0) AS z
  FROM feature_values JOIN feature_scales USING (pos)
),
distances AS (
  SELECT label, sqrt(coalesce(sum(z * z), 0)) AS distance FROM offsets GROUP BY conn_id, label
)
SELECT label, count(*) AS n, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM distances
GROUP BY label
