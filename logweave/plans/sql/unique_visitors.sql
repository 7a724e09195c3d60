WITH t AS (
  SELECT try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') AS et, nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip FROM weblog_lines
)
SELECT et::DATE AS day, count(*) AS views, count(DISTINCT ip) AS visitors
FROM t WHERE et IS NOT NULL GROUP BY 1
