-- datasets: connections
SELECT conn_id, label, center_id, distance FROM assigned WHERE set_name = 'fine'
