-- datasets: connections
SELECT set_name,
       CAST(count(DISTINCT center_id) AS INTEGER) AS n_centers,
       CAST(count(DISTINCT assigned.center_id) AS INTEGER) AS n_used,
       count(conn_id) AS n_rows, avg(distance) AS score, sum(distance * distance) AS cost
FROM connection_centers LEFT JOIN assigned USING (set_name, center_id)
GROUP BY set_name
