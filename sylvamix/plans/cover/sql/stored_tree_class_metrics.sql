-- datasets: cover
WITH counted AS (
  SELECT tree_id, classes.label,
         count(*) FILTER (scored.label = classes.label) AS n_actual,
         count(*) FILTER (prediction = classes.label) AS n_predicted,
         count(*) FILTER (scored.label = classes.label AND prediction = classes.label) AS n_correct
  FROM (SELECT DISTINCT tree_id FROM cover_trees)
  LEFT JOIN (SELECT * FROM decoded_plots JOIN tree_answers USING (features)) scored USING (tree_id),
  classes
  GROUP BY tree_id, classes.label
),
rated AS (
  SELECT *,
         n_correct / greatest(n_predicted, 1) AS label_precision,
         n_correct / greatest(n_actual, 1) AS label_recall,
         sum(n_correct) OVER tree / greatest(sum(n_actual) OVER tree, 1) AS accuracy
  FROM counted
  WINDOW tree AS (PARTITION BY tree_id)
)
SELECT *, CAST(dense_rank() OVER (ORDER BY accuracy DESC, tree_id DESC) AS INTEGER) AS place
FROM rated
