connection_fields AS (
  SELECT *,
         string_split(nullif(rtrim(line, ','), ''), ',') AS fields,
         [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(f) AS DOUBLE))
               THEN TRY_CAST(trim(f) AS DOUBLE) END FOR f IN fields] AS numbers
  FROM connection_lines
),
connections AS (
  SELECT conn_id, sensor_id, captured_at, line, fields[42] AS label,
         numbers[1:1] || numbers[5:41] AS features
  FROM connection_fields
  WHERE len(fields) = 42 AND list_count(numbers[1:1] || numbers[5:41]) = 38
),
feature_values AS (
  SELECT conn_id, label, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS pos,
         unnest(features) AS value
  FROM connections
),
feature_scales AS (
  SELECT pos, avg(value) AS overall_mean,
         CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 0 END AS overall_stddev
  FROM feature_values
  GROUP BY pos
),
nearest AS (
  SELECT conn_id, set_name,
         min({'distance': list_distance(features, center), 'center_id': center_id}) AS best
  FROM connections, connection_centers
  GROUP BY conn_id, set_name
),
assigned AS (
  SELECT connections.*, set_name, best.center_id, best.distance
  FROM connections JOIN nearest USING (conn_id)
)
