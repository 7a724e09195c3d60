WITH t AS (
  SELECT nullif(regexp_extract(line, '\s(http://www\.bitforum\.example/thread.*?\.html)', 1), '') AS url FROM weblog_lines
), th AS (
  SELECT url, TRY_CAST(nullif(regexp_extract(url, '^http://www\.bitforum\.example/thread-(\d+)-', 1), '') AS BIGINT) AS thread_id
  FROM t WHERE url IS NOT NULL
)
SELECT thread_id, count(*) AS num, count(DISTINCT url) AS pages
FROM th WHERE thread_id IS NOT NULL
GROUP BY thread_id ORDER BY num DESC, thread_id ASC LIMIT 50
