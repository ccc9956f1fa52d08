-- datasets: wiki
SELECT id AS page_id, title, plain_text
FROM plain_texts JOIN records USING (origin, id, page_no)
WHERE origin = 'page'
