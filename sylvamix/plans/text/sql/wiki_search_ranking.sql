-- datasets: wiki
WITH sought AS (
  SELECT DISTINCT search_id, lower(coalesce(lemma, token)) AS term
  FROM (SELECT search_id, unnest(regexp_extract_all(phrase, '[\p{L}\p{N}]+')) AS token
        FROM wiki_searches)
  LEFT JOIN lemma_forms ON form = token
  WHERE regexp_full_match(coalesce(lemma, token), '\p{L}{3,}')
    AND NOT EXISTS (SELECT 1 FROM stop_words WHERE word = coalesce(lemma, token))
),
scores AS (
  SELECT search_id, page_id, CAST(count(*) AS INTEGER) AS n_matched, sum(weight) AS score
  FROM sought JOIN weights USING (term)
  GROUP BY search_id, page_id
)
SELECT search_id, CAST(row_number() OVER best AS INTEGER) AS place, page_id, n_matched, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY search_id ORDER BY round(score, 9) DESC, page_id)
QUALIFY place <= 10
