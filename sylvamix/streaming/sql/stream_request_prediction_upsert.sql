-- datasets: cover
SELECT request_id, sent_at, line, prediction, votes
FROM requests LEFT JOIN forest_answers USING (features)
WHERE features IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sent_at DESC NULLS LAST, line DESC) = 1
