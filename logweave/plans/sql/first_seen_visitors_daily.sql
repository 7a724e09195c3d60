WITH t AS (
  SELECT try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') AS et, nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip FROM weblog_lines
), pairs AS (
  SELECT DISTINCT et::DATE AS day, ip FROM t WHERE et IS NOT NULL AND ip IS NOT NULL
), firsts AS (
  SELECT ip, min(day) AS first_day FROM pairs GROUP BY ip
)
SELECT p.day, count(*) FILTER (WHERE p.day = f.first_day) AS new_visitors, count(*) AS visitors
FROM pairs p JOIN firsts f USING (ip) GROUP BY p.day
