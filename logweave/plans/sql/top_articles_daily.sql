WITH t AS (
  SELECT try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') AS et, nullif(regexp_extract(line, '\s(http://www\.bitforum\.example/thread.*?\.html)', 1), '') AS url FROM weblog_lines
), counts AS (
  SELECT et::DATE AS day, url, count(*) AS num FROM t WHERE et IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY num DESC, url ASC)::INTEGER AS rank, url, num FROM counts
)
SELECT day, rank, url, num FROM ranked WHERE rank <= 50
