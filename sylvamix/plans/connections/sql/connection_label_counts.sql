-- datasets: connections
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS place
FROM connections
GROUP BY label
