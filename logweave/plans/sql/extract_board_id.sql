SELECT line_id, nullif(regexp_extract(line, 'fid=(\d+)', 1), '') AS board_id FROM weblog_lines
