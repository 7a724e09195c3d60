WITH t AS (
  SELECT try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S')::DATE AS day,
         nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip
  FROM weblog_lines
), pairs AS (
  SELECT DISTINCT day, ip FROM t WHERE day IS NOT NULL AND ip IS NOT NULL
), firsts AS (
  SELECT ip, min(day) AS cohort FROM pairs GROUP BY ip
), sizes AS (
  SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort
)
SELECT cohort, (day - cohort)::INTEGER AS days_later, count(*) AS visitors, count(*)::DOUBLE / any_value(size) AS rate
FROM pairs JOIN firsts USING (ip) JOIN sizes USING (cohort) GROUP BY 1, 2
