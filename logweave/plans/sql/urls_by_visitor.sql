WITH x AS (
  SELECT nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip,
         nullif(regexp_extract(line, '(https?://.*?)\s', 1), '') AS url
  FROM weblog_lines
)
SELECT ip, list(url ORDER BY url ASC NULLS FIRST) AS urls
FROM x
GROUP BY ip
