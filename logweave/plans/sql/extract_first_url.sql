SELECT line_id, nullif(regexp_extract(line, '(https?://.*?)\s', 1), '') AS url FROM weblog_lines
