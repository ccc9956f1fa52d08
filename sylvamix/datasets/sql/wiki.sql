spans AS (
  SELECT 'page' AS origin, page_id AS id, 0 AS page_no, xml FROM wiki_pages
  UNION ALL
  SELECT origin, id, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER), unnest(pieces)
  FROM (
    SELECT origin, id, regexp_extract_all(xml, '(?s)<page>.*?</page>') AS pieces
    FROM (SELECT 'dump' AS origin, dump_id AS id, xml FROM wiki_dumps
          UNION SELECT 'start', page_id, xml FROM wiki_pages)
  )
),
elements AS (
  SELECT origin, id, page_no,
         [replace(replace(replace(replace(replace(
            content, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&')
          FOR content IN [
            regexp_extract_all(xml, '(?s)<title>(.*?)</title>', 1)[1],
            regexp_extract_all(xml, '(?s)<timestamp>(.*?)</timestamp>', 1)[1],
            regexp_extract_all(xml, '(?s)<text(?:\s[^<>]*[^/<>])?>(.*?)</text>', 1)[1]
          ]] AS contents
  FROM spans
),
records AS (
  SELECT origin, id, page_no, contents[1] AS title,
         try_strptime(contents[2], '%Y-%m-%dT%H:%M:%SZ') AS revised_at,
         coalesce(contents[3], '') AS text,
         regexp_matches(coalesce(contents[3], ''), '[^ \t\r\n]') AS readable
  FROM elements
),
without_templates AS (
  SELECT origin, id, page_no, regexp_replace(text, '(?s)<!--.*?-->', ' ', 'g') AS text
  FROM records WHERE readable
  UNION ALL
  SELECT origin, id, page_no, regexp_replace(text, '\{\{[^{}]*\}\}', ' ', 'g')
  FROM without_templates WHERE regexp_matches(text, '\{\{[^{}]*\}\}')
),
without_links AS (
  SELECT origin, id, page_no, regexp_replace(text, '<[A-Za-z/][^<>]*>', ' ', 'g') AS text
  FROM without_templates WHERE NOT regexp_matches(text, '\{\{[^{}]*\}\}')
  UNION ALL
  SELECT origin, id, page_no, regexp_replace(text, '\[\[[^\[\]]*?([^\[\]|]*)\]\]', '\1', 'g')
  FROM without_links WHERE regexp_matches(text, '\[\[[^\[\]]*\]\]')
),
plain_texts AS (
  SELECT origin, id, page_no,
         regexp_replace(text, '''{2,}|={2,}', '', 'g') AS unmarked,
         trim(regexp_replace(unmarked, '[ \t\r\n]+', ' ', 'g'), ' ') AS plain_text
  FROM without_links WHERE NOT regexp_matches(text, '\[\[[^\[\]]*\]\]')
),
tokens AS (
  SELECT origin, id, page_no, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos,
         unnest(words) AS token
  FROM (SELECT *, regexp_extract_all(plain_text, '[\p{L}\p{N}]+') AS words FROM plain_texts)
),
lemmas AS (
  SELECT *, CASE WHEN regexp_full_match(lemma, '\p{L}{3,}')
                  AND NOT EXISTS (SELECT 1 FROM stop_words WHERE word = lemma)
                 THEN lower(lemma) END AS term
  FROM (SELECT tokens.*, coalesce(lemma_forms.lemma, token) AS lemma
        FROM tokens LEFT JOIN lemma_forms ON form = token)
),
counts AS (
  SELECT origin, id, page_no, term, count(*) AS n,
         count(*) / sum(count(*)) OVER (PARTITION BY origin, id, page_no) AS tf
  FROM lemmas WHERE term IS NOT NULL
  GROUP BY origin, id, page_no, term
),
vocabulary AS (
  SELECT term, count(*) AS df, CAST(sum(n) AS BIGINT) AS n_total,
         ln((SELECT count(*) FROM records WHERE origin = 'page' AND readable) / count(*)) AS idf
  FROM counts WHERE origin = 'page'
  GROUP BY term
),
weights AS (
  SELECT id AS page_id, term, n, tf, df, tf * idf AS weight
  FROM counts JOIN vocabulary USING (term) WHERE origin = 'page'
),
current_versions AS (
  SELECT * FROM records WHERE origin <> 'page' AND title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY revised_at DESC NULLS LAST, text DESC) = 1
)
