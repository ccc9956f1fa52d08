-- datasets: cover
SELECT request_id, sent_at, line, prediction, votes
FROM requests LEFT JOIN forest_answers USING (features)
