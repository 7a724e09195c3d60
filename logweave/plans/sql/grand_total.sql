SELECT count(*) AS num FROM weblog_lines
