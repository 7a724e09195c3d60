WITH split AS (
  SELECT line_no, line,
         list_transform(
           string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)),
           lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fs
  FROM ip_range_lines
), typed AS (
  SELECT line_no, len(fs) AS n, fs[1] AS a, fs[2] AS b, fs[3] AS location,
         regexp_full_match(coalesce(fs[1], ''), '\d{1,3}(\.\d{1,3}){3}')
           AND regexp_full_match(coalesce(fs[2], ''), '\d{1,3}(\.\d{1,3}){3}') AS addr_ok
  FROM split
), nums AS (
  SELECT *,
    CASE WHEN addr_ok THEN
      ((((string_split(a, '.')[1]::BIGINT << 8) | string_split(a, '.')[2]::BIGINT) << 8
        | string_split(a, '.')[3]::BIGINT) << 8) | string_split(a, '.')[4]::BIGINT END AS start_num,
    CASE WHEN addr_ok THEN
      ((((string_split(b, '.')[1]::BIGINT << 8) | string_split(b, '.')[2]::BIGINT) << 8
        | string_split(b, '.')[3]::BIGINT) << 8) | string_split(b, '.')[4]::BIGINT END AS end_num
  FROM typed
), dedup AS (
  SELECT * FROM nums WHERE n >= 3 AND addr_ok AND location <> '' AND start_num <= end_num
  QUALIFY row_number() OVER (PARTITION BY start_num, end_num, location ORDER BY line_no) = 1
), ranges AS (
  SELECT d.line_no, d.start_num, d.end_num, d.location FROM dedup d
  WHERE NOT EXISTS (SELECT 1 FROM dedup o WHERE o.line_no <> d.line_no
                    AND o.start_num <= d.end_num AND d.start_num <= o.end_num)
), parsed_boards AS (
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
), ips AS (
  SELECT line, nullif(regexp_extract(line, '(?:\d{1,3}\.){3}\d{1,3}', 0), '') AS ip FROM weblog_lines
), folded AS (
  SELECT line, ip, CASE WHEN ip IS NOT NULL THEN
      ((((string_split(ip, '.')[1]::BIGINT << 8) | string_split(ip, '.')[2]::BIGINT) << 8
        | string_split(ip, '.')[3]::BIGINT) << 8) | string_split(ip, '.')[4]::BIGINT END AS n
  FROM ips
), located AS (
  SELECT f.line, f.ip, f.n, r.start_num, r.end_num, r.location,
    CASE WHEN f.ip IS NULL THEN 'no_ip' WHEN r.start_num IS NULL THEN 'unmatched' ELSE 'matched' END AS status
  FROM folded f LEFT JOIN ranges r ON f.n BETWEEN r.start_num AND r.end_num
)
SELECT b.id, b.name, CASE WHEN l.status = 'matched' THEN l.location END AS location, count(*) AS num
FROM located l JOIN boards b ON nullif(regexp_extract(l.line, 'fid=(\d+)', 1), '') = b.id
GROUP BY 1, 2, 3
