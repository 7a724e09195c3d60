SELECT nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip, count(*) AS num
FROM weblog_lines
GROUP BY 1
