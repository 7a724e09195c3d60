WITH urls AS (
  SELECT nullif(regexp_extract(line, '\s(http://www\.bitforum\.example/thread.*?\.html)', 1), '') AS url
  FROM weblog_lines
)
SELECT count(*) AS num, url
FROM urls WHERE url IS NOT NULL
GROUP BY url
ORDER BY num DESC, url ASC
LIMIT 50
