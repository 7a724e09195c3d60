SELECT line_id, unnest(CASE
           WHEN line = '' THEN ['']
           WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
           ELSE string_split(rtrim(line, ' '), ' ')
         END) AS word
FROM socket_lines
