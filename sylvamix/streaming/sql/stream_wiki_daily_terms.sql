-- datasets: wiki
SELECT published_day, term, count(*) AS df, CAST(sum(n) AS BIGINT) AS n_total
FROM counts
JOIN (SELECT DISTINCT dump_id, CAST(published_at AS DATE) AS published_day FROM wiki_dumps)
  ON origin = 'dump' AND id = dump_id
GROUP BY published_day, term
