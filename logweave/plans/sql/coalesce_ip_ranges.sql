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
), ordered AS (
  SELECT *, lag(end_num) OVER (ORDER BY start_num, end_num, line_no) AS prev_end,
            lag(location) OVER (ORDER BY start_num, end_num, line_no) AS prev_loc
  FROM ranges
), flagged AS (
  SELECT *, CASE WHEN start_num = prev_end + 1 AND location = prev_loc THEN 0 ELSE 1 END AS brk FROM ordered
), runs AS (
  SELECT *, sum(brk) OVER (ORDER BY start_num, end_num, line_no) AS run_id FROM flagged
)
SELECT min(start_num) AS start_num, max(end_num) AS end_num, any_value(location) AS location, count(*) AS ranges
FROM runs GROUP BY run_id
