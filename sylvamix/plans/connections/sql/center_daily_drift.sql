-- datasets: connections
WITH timed AS (
  SELECT CAST(captured_at AS DATE) AS capture_day, center_id, distance
  FROM assigned WHERE set_name = 'watch' AND captured_at IS NOT NULL
),
daily AS (SELECT capture_day, count(*) AS n, avg(distance) AS score FROM timed GROUP BY ALL),
cells AS (SELECT capture_day, center_id, count(*) AS size FROM timed GROUP BY ALL),
usual AS (
  SELECT center_id, count(*) / sum(count(*)) OVER () AS share FROM timed GROUP BY center_id
)
SELECT capture_day, n, score, sum(abs(coalesce(size, 0) / n - share)) / 2 AS drift
FROM (SELECT * FROM daily, usual) LEFT JOIN cells USING (capture_day, center_id)
GROUP BY capture_day, n, score
