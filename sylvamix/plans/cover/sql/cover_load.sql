-- datasets: cover
SELECT plot_id,
       CASE WHEN fields IS NULL THEN 'empty'
            WHEN len(fields) <> 55 THEN 'width'
            WHEN list_count(numbers) < 55 THEN 'number'
            WHEN label IS NULL THEN 'class'
            ELSE 'ok' END AS outcome,
       label, features
FROM plot_fields LEFT JOIN plots USING (plot_id)
