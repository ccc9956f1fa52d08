reading_fields AS (
  SELECT *,
         string_split(nullif(rtrim(line, ','), ''), ',') AS fields,
         [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(f) AS DOUBLE))
               THEN TRY_CAST(trim(f) AS DOUBLE) END FOR f IN fields] AS numbers
  FROM reading_lines
),
usable_readings AS (
  SELECT reading_id, machine_id, received_at, numbers[1] AS value, numbers[3] AS status,
         CASE WHEN trunc(status) = 0 THEN 0 ELSE 1 END AS status_group,
         CASE WHEN regexp_full_match(fields[6], '\d{4}/\d\d?/\d\d? \d\d?:\d\d')
              THEN try_strptime(fields[6], '%Y/%m/%d %H:%M') END AS measured_at
  FROM reading_fields
  WHERE numbers[1] IS NOT NULL AND numbers[3] IS NOT NULL
),
component_logs AS (
  SELECT DISTINCT reading_id, machine_id, received_at, component_id,
         numbers[1] AS value, trunc(numbers[3]) <> 0 AS failed,
         numbers[1] - mean[1] AS dx, numbers[2] - mean[2] AS dy,
         cov[1][1] * cov[2][2] - cov[1][2] * cov[2][1] AS det,
         ln(weight / (2 * pi() * sqrt(det)))
           - (cov[2][2] * dx * dx - 2 * cov[1][2] * dx * dy + cov[1][1] * dy * dy) / (2 * det)
           AS score
  FROM reading_fields, nominal_mixture
  WHERE len(fields) IN (5, 6) AND list_count(numbers[1:5]) = 5
),
scored_readings AS (
  SELECT reading_id, machine_id, received_at, value, failed,
         min(component_id) FILTER (score = best) AS component_id,
         1 / sum(exp(score - best)) AS probability,
         max(best) + ln(sum(exp(score - best))) AS log_density
  FROM (SELECT *, max(score) OVER (PARTITION BY reading_id) AS best FROM component_logs)
  GROUP BY reading_id, machine_id, received_at, value, failed
)
