-- datasets: wiki
SELECT id AS page_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS length,
       map_from_entries(coalesce(list((term, n) ORDER BY term) FILTER (n > 0), [])) AS counts
FROM records LEFT JOIN counts USING (origin, id, page_no)
WHERE origin = 'page' AND readable
GROUP BY id
