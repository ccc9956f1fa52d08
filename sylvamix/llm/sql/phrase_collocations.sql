WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\n-\r]')) AS piece FROM lowered)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), spans AS (
    SELECT lang, words, size, unnest(generate_series(1, len(words) - size + 1)) AS start
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS size FROM pieces)
), common AS MATERIALIZED (
    SELECT lang, size, array_to_string(words[start:start + size - 1], ' ') AS phrase, count(*) AS f
    FROM spans GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM common AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM common AS longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND longer.f >= own.f
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN common AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN common AS rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
