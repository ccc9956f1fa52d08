-- datasets: connections
SELECT conn_id, given.sensor_id, given.captured_at,
       CASE WHEN fields IS NULL THEN 'empty'
            WHEN len(fields) <> 42 THEN 'width'
            WHEN features IS NULL THEN 'number'
            ELSE 'ok' END AS outcome,
       label, features
FROM connection_fields given LEFT JOIN connections USING (conn_id)
