WITH parsed_boards AS (
  SELECT line_no,
    CASE json_type(line, '$.id') WHEN 'VARCHAR' THEN json_extract_string(line, '$.id')
      WHEN 'NULL' THEN NULL ELSE json_extract(line, '$.id')::VARCHAR END AS id,
    CASE json_type(line, '$.name') WHEN 'VARCHAR' THEN json_extract_string(line, '$.name')
      WHEN 'NULL' THEN NULL ELSE json_extract(line, '$.name')::VARCHAR END AS name,
    CASE json_type(line, '$.rank') WHEN 'VARCHAR' THEN json_extract_string(line, '$.rank')
      WHEN 'NULL' THEN NULL ELSE json_extract(line, '$.rank')::VARCHAR END AS rank
  FROM board_json_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), boards AS (
  SELECT id, name, rank FROM parsed_boards WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
), hits AS (
  SELECT try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S')::DATE AS day, nullif(regexp_extract(line, 'fid=(\d+)', 1), '') AS id FROM weblog_lines
)
SELECT h.day, count(*) AS num, h.id, b.name, b.rank
FROM hits h JOIN boards b ON h.id = b.id
WHERE h.day IS NOT NULL
GROUP BY h.day, h.id, b.name, b.rank
