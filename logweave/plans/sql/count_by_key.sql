SELECT CASE WHEN regexp_matches(line, '(https?://.*?)\s') THEN 'inDirect' ELSE 'direct' END AS type, count(*) AS num
FROM weblog_lines GROUP BY 1
