SELECT count(*) AS num, nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip
FROM weblog_lines
WHERE line <> ''
GROUP BY 2
ORDER BY num DESC, ip ASC NULLS LAST
LIMIT 10
