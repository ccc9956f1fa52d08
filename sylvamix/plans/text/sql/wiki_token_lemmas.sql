-- datasets: wiki
SELECT id AS page_id, pos, token, lemma, term FROM lemmas WHERE origin = 'page'
