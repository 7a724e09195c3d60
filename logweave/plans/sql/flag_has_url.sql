SELECT line_id, CASE WHEN regexp_matches(line, '(https?://.*?)\s') THEN 'inDirect' ELSE 'direct' END AS type
FROM weblog_lines
