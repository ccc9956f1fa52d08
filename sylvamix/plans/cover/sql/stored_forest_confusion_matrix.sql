-- datasets: cover
SELECT label, prediction, count(plot_id) AS n
FROM (SELECT actual.label, predicted.label AS prediction FROM classes actual, classes predicted)
LEFT JOIN (SELECT * FROM decoded_plots JOIN forest_answers USING (features))
  USING (label, prediction)
GROUP BY label, prediction
