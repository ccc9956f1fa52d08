WITH RECURSIVE occurrences AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents
), words AS MATERIALIZED (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
        count(*) AS n
    FROM occurrences WHERE length(run) >= 5 GROUP BY ALL HAVING n >= 3
), gaps AS MATERIALIZED (
    SELECT word, left(word, gap - 1) AS head, substr(word, gap + 1) AS tail
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS gap FROM words)
), shortened AS (
    SELECT gaps.word, words.word AS other FROM gaps JOIN words ON head || tail = words.word
), near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (head, tail) WHERE a.word != b.word
    UNION SELECT word, other FROM shortened
    UNION SELECT other, word FROM shortened
), commonest AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS most
    FROM near JOIN words ON other = words.word GROUP BY near.word
), linked AS MATERIALIZED (
    SELECT word, if(most >= 2 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(most >= 2 * n, most, NULL) AS form_n
    FROM words LEFT JOIN commonest USING (word)
), walked AS (
    SELECT word, word AS root, form AS onward FROM linked
    UNION ALL SELECT walked.word, linked.word, form FROM walked JOIN linked ON onward = linked.word
)
SELECT word, form, root, n, n_near, form_n FROM linked JOIN walked USING (word) WHERE onward IS NULL
