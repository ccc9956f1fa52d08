plot_fields AS (
  SELECT *,
         string_split(nullif(rtrim(line, ','), ''), ',') AS fields,
         [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(f) AS DOUBLE))
               THEN TRY_CAST(trim(f) AS DOUBLE) END FOR f IN fields] AS numbers
  FROM cover_lines
),
plots AS (
  SELECT plot_id, numbers[1:54] AS features, CAST(numbers[55] - 1 AS INTEGER) AS label
  FROM plot_fields
  WHERE len(fields) = 55 AND list_count(numbers) = 55 AND numbers[55] IN (1, 2, 3, 4, 5, 6, 7)
),
coded_plots AS (
  SELECT plot_id,
         coalesce(list_position(plots.features[11:14], 1), 0) - 1 AS area_code,
         coalesce(list_position(plots.features[15:54], 1), 0) - 1 AS soil_code,
         plots.features[1:10] || CAST([area_code, soil_code] AS DOUBLE[]) AS features,
         label
  FROM plots
),
decoded_plots AS (SELECT * FROM coded_plots WHERE area_code >= 0 AND soil_code >= 0),
request_fields AS (
  SELECT *,
         string_split(nullif(rtrim(line, ','), ''), ',') AS fields,
         [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(f) AS DOUBLE))
               THEN TRY_CAST(trim(f) AS DOUBLE) END FOR f IN fields] AS numbers
  FROM cover_requests
),
requests AS (
  SELECT request_id, sent_at, line,
         CASE WHEN len(fields) = 12 AND list_count(numbers) = 12
               AND list_contains(range(4), numbers[11]) AND list_contains(range(40), numbers[12])
              THEN numbers END AS features
  FROM request_fields
),
classes AS (SELECT CAST(range AS INTEGER) AS label FROM range(7)),
descent AS (
  SELECT features, tree_id, node_no
  FROM (SELECT features FROM decoded_plots UNION SELECT features FROM requests)
  JOIN cover_trees ON node_no = 1 AND features IS NOT NULL
  UNION ALL
  SELECT features, tree_id,
         2 * node_no + CASE WHEN features[feature + 1] <= threshold
                              OR list_contains(left_codes, features[feature + 1]) THEN 0 ELSE 1 END
  FROM descent JOIN cover_trees USING (tree_id, node_no)
  WHERE leaf_label IS NULL
),
tree_answers AS (
  SELECT features, tree_id, leaf_label AS prediction
  FROM descent JOIN cover_trees USING (tree_id, node_no)
  QUALIFY node_no = max(node_no) OVER (PARTITION BY features, tree_id)
),
forest_answers AS (
  SELECT features, prediction, CAST(count(*) AS INTEGER) AS votes
  FROM tree_answers
  WHERE prediction IS NOT NULL
  GROUP BY features, prediction
  QUALIFY row_number() OVER (PARTITION BY features ORDER BY count(*) DESC, prediction) = 1
)
