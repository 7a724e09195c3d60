WITH t AS (
  SELECT nullif(regexp_extract(line, '\s(http://www\.bitforum\.example/thread.*?\.html)', 1), '') AS url, nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip FROM weblog_lines
)
SELECT url, count(*) AS num, count(DISTINCT ip) AS visitors FROM t WHERE url IS NOT NULL GROUP BY url
