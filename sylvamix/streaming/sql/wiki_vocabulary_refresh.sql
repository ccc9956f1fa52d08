-- datasets: wiki
SELECT term, count(*) AS df, CAST(sum(n) AS BIGINT) AS n_total
FROM counts JOIN current_versions USING (origin, id, page_no)
GROUP BY term
