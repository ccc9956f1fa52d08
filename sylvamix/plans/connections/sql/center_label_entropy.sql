-- datasets: connections
WITH shares AS (
  SELECT center_id, label, count(*) AS size,
         count(*) / sum(count(*)) OVER (PARTITION BY center_id) AS share
  FROM assigned
  GROUP BY center_id, label
)
SELECT center_id, set_name, CAST(coalesce(sum(size), 0) AS BIGINT) AS n,
       first(label ORDER BY size DESC, label) AS top_label,
       max(share) AS purity, sum(share * log2(1 / share)) AS entropy
FROM connection_centers LEFT JOIN shares USING (center_id)
GROUP BY center_id, set_name
