SELECT line_id, line FROM weblog_lines WHERE line <> ''
