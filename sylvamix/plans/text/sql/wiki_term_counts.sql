-- datasets: wiki
SELECT id AS page_id, term, title, n
FROM counts JOIN records USING (origin, id, page_no)
WHERE origin = 'page'
