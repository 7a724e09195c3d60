WITH u AS (
  SELECT nullif(regexp_extract(line, '(https?://.*?)\s', 1), '') AS url FROM weblog_lines
), h AS (
  SELECT translate(regexp_extract(url, '^[^:]*://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM u WHERE url IS NOT NULL
)
SELECT host, count(*) AS num, count(*)::DOUBLE / sum(count(*)) OVER () AS rate FROM h GROUP BY host
