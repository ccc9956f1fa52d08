SELECT source,
       CAST(coalesce(len(string_split(nullif(rtrim(line, ','), ''), ',')), 0) AS INT) AS n_fields,
       count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (SELECT 'cover_lines' AS source, line FROM cover_lines
      UNION ALL SELECT 'cover_requests', line FROM cover_requests
      UNION ALL SELECT 'connection_lines', line FROM connection_lines
      UNION ALL SELECT 'reading_lines', line FROM reading_lines)
GROUP BY source, n_fields
