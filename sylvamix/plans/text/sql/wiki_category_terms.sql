-- datasets: wiki
WITH members AS (
  SELECT page_id, category, count(*) OVER (PARTITION BY category) AS size
  FROM wiki_pages JOIN records ON origin = 'page' AND id = page_id
  WHERE readable AND category IS NOT NULL
),
means AS (
  SELECT category, term, count(*) AS n_pages, sum(weight) / size AS mean_weight
  FROM weights JOIN members USING (page_id)
  GROUP BY category, term, size
)
SELECT category, CAST(row_number() OVER heaviest AS INTEGER) AS place, term, n_pages, mean_weight
FROM means
WINDOW heaviest AS (PARTITION BY category ORDER BY round(mean_weight, 9) DESC, term)
QUALIFY place <= 20
