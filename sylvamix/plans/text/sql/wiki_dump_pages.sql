-- datasets: wiki
SELECT id AS dump_id, page_no, title, revised_at, CAST(length(text) AS INTEGER) AS text_chars
FROM records WHERE origin = 'dump'
