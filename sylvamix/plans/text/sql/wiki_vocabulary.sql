-- datasets: wiki
SELECT term, row_number() OVER (ORDER BY df DESC, term) - 1 AS term_no, df, n_total, idf
FROM vocabulary
