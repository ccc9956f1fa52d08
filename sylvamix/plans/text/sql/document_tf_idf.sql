WITH counts AS (
  SELECT doc_id, lower(token) AS term, count(*) AS n
  FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS token FROM documents)
  WHERE regexp_full_match(token, '\p{L}{3,}')
  GROUP BY doc_id, term
)
SELECT doc_id, term, n, count(*) OVER (PARTITION BY term) AS df,
       n / sum(n) OVER (PARTITION BY doc_id) * ln((SELECT count(*) FROM documents) / df) AS weight
FROM counts
