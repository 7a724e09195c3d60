SELECT line_id, nullif(regexp_extract(line, '\s(http://www\.bitforum\.example/thread.*?\.html)', 1), '') AS url FROM weblog_lines
