WITH pieces AS (
  SELECT CASE
           WHEN line = '' THEN ['']
           WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
           ELSE string_split(rtrim(line, ' '), ' ')
         END AS words
  FROM socket_lines
)
SELECT word, count(*) AS num
FROM (SELECT unnest(words) AS word FROM pieces)
GROUP BY word
