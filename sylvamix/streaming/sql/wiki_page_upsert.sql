-- datasets: wiki
SELECT title, revised_at, text FROM current_versions WHERE readable
