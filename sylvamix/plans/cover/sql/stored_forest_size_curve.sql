-- datasets: cover
WITH sizes AS (
  SELECT tree_id AS last_tree, CAST(row_number() OVER (ORDER BY tree_id) AS INTEGER) AS n_trees
  FROM cover_trees WHERE node_no = 1
),
answers AS (
  SELECT n_trees, features, prediction
  FROM tree_answers JOIN sizes ON tree_id <= last_tree
  WHERE prediction IS NOT NULL
  GROUP BY n_trees, features, prediction
  QUALIFY row_number() OVER (PARTITION BY n_trees, features ORDER BY count(*) DESC, prediction) = 1
)
SELECT n_trees, count(*) FILTER (label = prediction) AS n_correct,
       n_correct / (SELECT greatest(count(*), 1) FROM decoded_plots) AS accuracy
FROM sizes LEFT JOIN (SELECT * FROM answers JOIN decoded_plots USING (features)) USING (n_trees)
GROUP BY n_trees
