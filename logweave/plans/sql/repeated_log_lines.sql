SELECT file_name, line, count(*) AS copies, min(line_no) AS first_line_no
FROM weblog_lines
WHERE line <> '' AND NOT starts_with(line, '#')
GROUP BY file_name, line HAVING count(*) >= 2
