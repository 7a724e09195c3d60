WITH labelled AS (
  SELECT CASE
           WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/search\.php\?mod=blog\s') THEN 'blog'
           WHEN regexp_matches(line, '\shttp://www\.bitforum\.example/search\.php\?mod=forum\s') THEN 'forum'
         END AS search
  FROM weblog_lines
)
SELECT search, count(*) AS num FROM labelled WHERE search IS NOT NULL GROUP BY 1
