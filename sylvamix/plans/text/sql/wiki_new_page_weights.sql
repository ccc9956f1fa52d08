-- datasets: wiki
SELECT id AS dump_id, page_no, term, n, coalesce(df, 0) AS df, tf * idf AS weight
FROM counts LEFT JOIN vocabulary USING (term)
WHERE origin = 'dump'
