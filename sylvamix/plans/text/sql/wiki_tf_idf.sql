-- datasets: wiki
SELECT page_id, term, tf, df, weight FROM weights
