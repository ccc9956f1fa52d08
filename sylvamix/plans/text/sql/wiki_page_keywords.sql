-- datasets: wiki
SELECT page_id, CAST(row_number() OVER heaviest AS INTEGER) AS place, term, weight
FROM weights
WINDOW heaviest AS (PARTITION BY page_id ORDER BY round(weight, 9) DESC, term)
QUALIFY place <= 10
